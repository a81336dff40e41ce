WITH links (table_name, link, value) AS (
    SELECT 'shop_orders', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM customers
    UNION ALL SELECT 'shop_orders', 'order', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'category_translation', 'category', product_category_name
        FROM category_translation
    UNION ALL SELECT 'customers', 'zip', lpad(customer_zip_code_prefix, 5, '0') FROM customers
    UNION ALL SELECT 'sellers', 'zip', lpad(seller_zip_code_prefix, 5, '0') FROM sellers
    UNION ALL SELECT 'geolocation', 'zip', lpad(geolocation_zip_code_prefix, 5, '0')
        FROM geolocation
), relationships (child_table, parent_table, link) AS (
    VALUES
        ('shop_orders', 'customers', 'customer'),
        ('order_items', 'shop_orders', 'order'),
        ('order_payments', 'shop_orders', 'order'),
        ('order_reviews', 'shop_orders', 'order'),
        ('shop_orders', 'order_items', 'order'),
        ('order_items', 'products', 'product'),
        ('order_items', 'sellers', 'seller'),
        ('products', 'category_translation', 'category'),
        ('customers', 'geolocation', 'zip'),
        ('sellers', 'geolocation', 'zip')
)
SELECT
    child_table,
    parent_table,
    count(child.link) AS child_rows,
    count(child.link) - count(child.value) AS null_rows,
    count(child.value) FILTER (parent.value IS NULL) AS orphan_rows,
    count(DISTINCT child.value) FILTER (parent.value IS NULL) AS orphan_values
FROM relationships r
LEFT JOIN links child ON child.table_name = child_table AND child.link = r.link
LEFT JOIN (SELECT DISTINCT * FROM links) parent
    ON parent.table_name = parent_table AND parent.link = r.link AND parent.value = child.value
GROUP BY child_table, parent_table
