-- uses: sales_lines, fact_orders
SELECT
    l.order_year_month, customer_state, customer_city, product_category_name_english,
    l.order_status,
    count(DISTINCT order_id) AS total_orders,
    sum(total_items)::BIGINT AS total_items_sold,
    sum(total_price) AS total_revenue,
    sum(total_freight) AS total_freight_revenue,
    sum(total_payment_value) AS total_gmv,
    avg(total_price)::DOUBLE AS avg_ticket,
    avg(total_items) AS avg_items_per_order,
    avg(max_installments) AS avg_installments,
    count(DISTINCT l.customer_id) AS unique_customers,
    total_revenue::DOUBLE / total_orders AS revenue_per_order,
    if(total_gmv > 0, total_freight_revenue::DOUBLE / total_gmv, 0) AS freight_pct_revenue
FROM sales_lines l
JOIN fact_orders USING (order_id)
GROUP BY 1, 2, 3, 4, 5
