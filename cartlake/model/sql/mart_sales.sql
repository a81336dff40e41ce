-- uses: sales_lines
WITH entries AS (
    SELECT
        order_year_month, customer_state, customer_city, product_category_name_english,
        order_status, order_id, customer_id,
        nullif(count(order_item_id), 0) AS units,
        sum(price) AS revenue,
        sum(freight_value) AS freight,
        sum(gmv) AS gmv
    FROM sales_lines
    GROUP BY ALL
), plans AS (
    SELECT order_id, max(payment_installments) AS installments FROM order_payments GROUP BY order_id
)
SELECT
    order_year_month, customer_state, customer_city, product_category_name_english, order_status,
    count(*) AS total_orders,
    sum(units)::BIGINT AS total_items_sold,
    sum(revenue) AS total_revenue,
    sum(freight) AS total_freight_revenue,
    sum(gmv) AS total_gmv,
    total_revenue::DOUBLE / total_orders AS avg_ticket,
    total_items_sold / total_orders AS avg_items_per_order,
    avg(installments) AS avg_installments,
    count(DISTINCT customer_id) AS unique_customers,
    total_revenue::DOUBLE / total_orders AS revenue_per_order,
    if(total_gmv > 0, total_freight_revenue::DOUBLE / total_gmv, 0) AS freight_pct_revenue
FROM entries
LEFT JOIN plans USING (order_id)
GROUP BY 1, 2, 3, 4, 5
