-- uses: timed_orders, fact_reviews, dim_sellers
SELECT
    seller_id, seller_state, seller_city, order_year_month,
    count(DISTINCT order_id) AS total_orders,
    sum(price) AS total_revenue,
    sum(freight_value) AS total_freight,
    avg(order_score) AS avg_review_score,
    avg(is_on_time::INT) AS on_time_rate,
    avg(delay_days) AS avg_delay_days,
    count(DISTINCT product_id) AS unique_products_sold,
    CASE
        WHEN round(avg_review_score, 10) >= 4.5 AND on_time_rate >= 0.9 THEN 'Excelente'
        WHEN round(avg_review_score, 10) >= 4 AND on_time_rate >= 0.75 THEN 'Bom'
        WHEN round(avg_review_score, 10) >= 3 THEN 'Regular'
        ELSE 'Crítico'
    END AS seller_tier
FROM order_items
JOIN timed_orders USING (order_id)
LEFT JOIN (
    SELECT order_id, avg(review_score) AS order_score FROM fact_reviews GROUP BY order_id
) USING (order_id)
LEFT JOIN dim_sellers USING (seller_id)
WHERE order_status IN ('delivered', 'shipped')
GROUP BY 1, 2, 3, 4
