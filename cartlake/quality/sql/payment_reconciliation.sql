SELECT
    order_id, billed, paid,
    paid - billed AS difference,
    CASE
        WHEN billed IS NULL AND paid IS NULL THEN 'no_items_or_payments'
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN difference > 0.01 THEN 'overpaid'
        WHEN difference < -0.01 THEN 'underpaid'
    END AS finding
FROM shop_orders
LEFT JOIN (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed
    FROM order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM order_payments GROUP BY order_id
) USING (order_id)
WHERE finding IS NOT NULL
