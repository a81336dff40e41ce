SELECT
    row_number() OVER (ORDER BY count(*) DESC, order_status NULLS LAST)::INT AS position,
    order_status,
    count(*) AS order_count
FROM shop_orders
GROUP BY order_status
QUALIFY position <= 20
