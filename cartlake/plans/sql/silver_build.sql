-- uses: dim_customers, dim_sellers, dim_products, dim_geolocation, fact_reviews
SELECT 'dim_customers' AS table_name, count(*) AS row_count, 7 AS column_count FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*), 5 FROM dim_sellers
UNION ALL SELECT 'dim_products', count(*), 13 FROM dim_products
UNION ALL SELECT 'dim_geolocation', count(*), 6 FROM dim_geolocation
UNION ALL SELECT 'fact_orders', count(*), 26 FROM shop_orders
UNION ALL SELECT 'fact_order_items', count(*), 11 FROM order_items
UNION ALL SELECT 'fact_reviews', count(*), 11 FROM fact_reviews
