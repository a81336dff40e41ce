-- uses: fact_orders, customer_addresses, main_items, dim_sellers, zip_points
SELECT
    order_id, order_year_month, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, delivery_time_days, estimated_delivery_days, delay_days,
    is_on_time,
    customer_state, customer_city, destination.lat AS customer_lat, destination.lng AS customer_lng,
    seller_state, seller_city, origin.lat AS seller_lat, origin.lng AS seller_lng,
    total_items, total_freight,
    CASE
        WHEN delay_days <= -7 THEN '7+ dias adiantado'
        WHEN delay_days <= 0 THEN 'no prazo'
        WHEN delay_days <= 3 THEN 'até 3 dias de atraso'
        WHEN delay_days <= 7 THEN '4 a 7 dias de atraso'
        ELSE 'mais de 7 dias de atraso'
    END AS delay_bucket,
    concat_ws(' → ', seller_state, customer_state) AS delivery_route
FROM fact_orders
LEFT JOIN customer_addresses USING (customer_id)
LEFT JOIN main_items USING (order_id)
LEFT JOIN dim_sellers USING (seller_id)
LEFT JOIN zip_points destination ON destination.zip_code_prefix = customer_zip_code_prefix
LEFT JOIN zip_points origin ON origin.zip_code_prefix = seller_zip_code_prefix
WHERE order_status = 'delivered' AND delivery_time_days >= 0
