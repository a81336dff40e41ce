-- uses: sales_orders, customer_addresses, fact_order_items, dim_products
-- One row per item of a sales order, or one with a null order_item_id for an order without items.
SELECT *, product_category_name_english AS category
FROM sales_orders
LEFT JOIN customer_addresses USING (customer_id)
LEFT JOIN fact_order_items USING (order_id)
LEFT JOIN dim_products USING (product_id)
