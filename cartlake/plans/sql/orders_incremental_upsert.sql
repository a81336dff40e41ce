-- uses: newest_order_versions
SELECT * FROM shop_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * FROM newest_order_versions
