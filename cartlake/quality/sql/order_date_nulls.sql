SELECT *, 100 * null_count / nullif(total_rows, 0) AS null_pct
FROM (
    SELECT
        unnest([
            'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date'
        ]) AS column_name,
        count(*) - unnest([
            count(order_approved_at),
            count(order_delivered_carrier_date),
            count(order_delivered_customer_date)
        ]) AS null_count,
        count(*) AS total_rows
    FROM shop_orders
)
