-- uses: sales_orders
SELECT
    order_year_month,
    lower(trim(payment_type, ' ')) AS payment_type,
    count(*) AS payments,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(payment_value), 0) AS total_value,
    total_value::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY order_year_month), 0)
        AS value_share,
    avg(payment_installments) AS avg_installments
FROM order_payments
JOIN sales_orders USING (order_id)
GROUP BY 1, 2
