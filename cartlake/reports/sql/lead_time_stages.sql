-- uses: timed_orders
SELECT
    order_year_month,
    count(*) AS deliveries,
    count(*) FILTER (is_traced) AS traced_deliveries,
    avg(approval) FILTER (is_traced) AS avg_approval_days,
    avg(handling) FILTER (is_traced) AS avg_handling_days,
    avg(transit) FILTER (is_traced) AS avg_transit_days
FROM (
    SELECT
        order_year_month,
        date_diff('second', order_purchase_timestamp, order_approved_at) / 86400 AS approval,
        date_diff('second', order_approved_at, order_delivered_carrier_date) / 86400 AS handling,
        date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 86400
            AS transit,
        approval >= 0 AND handling >= 0 AND transit >= 0 AS is_traced
    FROM timed_orders
    WHERE order_status = 'delivered' AND delivery_time_days >= 0
)
GROUP BY order_year_month
