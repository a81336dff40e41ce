WITH keyed (table_name, key_value, content) AS (
    SELECT 'category_translation', product_category_name, to_json(t) FROM category_translation t
    UNION ALL SELECT 'customers', customer_id, to_json(t) FROM customers t
    UNION ALL SELECT 'sellers', seller_id, to_json(t) FROM sellers t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM products t
    UNION ALL SELECT 'shop_orders', order_id, to_json(t) FROM shop_orders t
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential, to_json(t)
        FROM order_payments t
    UNION ALL SELECT 'order_reviews', review_id, to_json(t) FROM order_reviews t
), per_key AS (
    SELECT table_name, key_value, count(*) AS copies, count(DISTINCT content::VARCHAR) AS contents
    FROM keyed
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_rows,
    count(key_value) FILTER (copies > 1) AS repeated_keys,
    row_count - null_key_rows - count(key_value) AS surplus_rows,
    count(key_value) FILTER (contents > 1) AS conflicting_keys
FROM unnest([
    'category_translation', 'customers', 'sellers', 'products', 'shop_orders', 'order_items',
    'order_payments', 'order_reviews'
]) AS checked (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
