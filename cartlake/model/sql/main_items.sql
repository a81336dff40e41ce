SELECT order_id, seller_id, product_id
FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
