-- uses: sales_lines, sales_orders
SELECT
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(price), 0) AS total_revenue,
    coalesce(sum(freight_value), 0) AS total_freight,
    coalesce(sum(gmv), 0) AS total_gmv,
    (SELECT coalesce(sum(payment_value), 0) FROM order_payments JOIN sales_orders USING (order_id))
        AS total_payment_value,
    total_revenue::DOUBLE / nullif(total_orders, 0) AS avg_ticket,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT customer_unique_id) AS unique_persons
FROM sales_lines
