-- uses: fact_reviews, fact_orders, customer_addresses, main_items, dim_products
SELECT
    review_id, order_id, order_year_month, customer_state,
    product_category_name_english AS main_category,
    seller_id AS main_seller_id,
    review_score, review_sentiment, has_comment, response_time_hours,
    delay_days, is_on_time, delivery_time_days, total_price,
    CASE WHEN review_score >= 5 THEN 'promoter' WHEN review_score = 4 THEN 'passive'
        ELSE 'detractor' END AS nps_category,
    CASE nps_category WHEN 'promoter' THEN 100 WHEN 'passive' THEN 0
        ELSE -100 END AS nps_score_contribution
FROM fact_reviews
LEFT JOIN fact_orders USING (order_id)
LEFT JOIN customer_addresses USING (customer_id)
LEFT JOIN main_items USING (order_id)
LEFT JOIN dim_products USING (product_id)
