WITH checks (order_id, rule, event, predecessor) AS (
    SELECT order_id, 'delivered_before_purchase',
        order_delivered_customer_date, order_purchase_timestamp FROM shop_orders
    UNION ALL SELECT order_id, 'approved_before_purchase',
        order_approved_at, order_purchase_timestamp FROM shop_orders
    UNION ALL SELECT order_id, 'shipped_before_approval',
        order_delivered_carrier_date, order_approved_at FROM shop_orders
    UNION ALL SELECT order_id, 'delivered_before_shipping',
        order_delivered_customer_date, order_delivered_carrier_date FROM shop_orders
)
SELECT order_id, rule, date_diff('second', event, predecessor) / 3600 AS hours_early
FROM checks
WHERE hours_early > 0
UNION ALL
SELECT order_id, 'delivered_without_dates', NULL
FROM shop_orders
WHERE lower(trim(order_status, ' ')) = 'delivered'
    AND (order_purchase_timestamp IS NULL OR order_delivered_customer_date IS NULL)
