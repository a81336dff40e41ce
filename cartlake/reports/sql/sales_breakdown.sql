-- uses: sales_lines
SELECT
    grouping(order_year_month) = 0 AS by_month,
    grouping(customer_state) = 0 AS by_state,
    grouping(category) = 0 AS by_category,
    order_year_month, customer_state, category,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_persons,
    coalesce(sum(price), 0) AS total_revenue,
    coalesce(sum(gmv), 0) AS total_gmv,
    total_revenue::DOUBLE / total_orders AS avg_ticket
FROM sales_lines
WHERE order_item_id IS NOT NULL
GROUP BY CUBE (order_year_month, customer_state, category)
HAVING count(*) > 0
