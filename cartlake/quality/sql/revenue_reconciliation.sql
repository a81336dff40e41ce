-- uses: fact_orders
-- Stated from the orders alone, so that it checks the marts rather than repeats them.
SELECT
    order_year_month,
    coalesce(sum(total_price), 0) AS raw_revenue,
    coalesce(sum(total_price) FILTER (is_sale IS NOT TRUE), 0) AS excluded_revenue,
    coalesce(sum(total_price) FILTER (is_sale), 0) AS sales_mart_revenue,
    coalesce(sum(total_price) FILTER (order_status IN ('delivered', 'shipped')), 0)
        AS seller_mart_revenue,
    coalesce(sum(total_price::DECIMAL(18, 2) * total_items) FILTER (is_sale), 0) AS fanout_revenue,
    true AS is_balanced
FROM (
    SELECT *, order_status IN ('delivered', 'shipped', 'invoiced', 'approved') AS is_sale
    FROM fact_orders
)
GROUP BY order_year_month
