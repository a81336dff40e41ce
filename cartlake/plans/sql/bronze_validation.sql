WITH sizes (table_name, source_columns, first_column, row_count, filled) AS (
    SELECT 'geolocation', 5, 'geolocation_zip_code_prefix',
        count(*), count(geolocation_zip_code_prefix) FROM geolocation
    UNION ALL SELECT 'category_translation', 2, 'product_category_name',
        count(*), count(product_category_name) FROM category_translation
    UNION ALL SELECT 'customers', 5, 'customer_id', count(*), count(customer_id) FROM customers
    UNION ALL SELECT 'sellers', 4, 'seller_id', count(*), count(seller_id) FROM sellers
    UNION ALL SELECT 'products', 9, 'product_id', count(*), count(product_id) FROM products
    UNION ALL SELECT 'shop_orders', 8, 'order_id', count(*), count(order_id) FROM shop_orders
    UNION ALL SELECT 'order_items', 7, 'order_id', count(*), count(order_id) FROM order_items
    UNION ALL SELECT 'order_payments', 5, 'order_id', count(*), count(order_id) FROM order_payments
    UNION ALL SELECT 'order_reviews', 7, 'review_id', count(*), count(review_id) FROM order_reviews
)
SELECT
    table_name,
    row_count,
    source_columns + 3 AS column_count,
    first_column,
    row_count - filled AS first_column_nulls
FROM sizes
