-- uses: sales_lines
SELECT
    row_number() OVER (ORDER BY sum(gmv) DESC, category)::INT AS position,
    category,
    sum(gmv) AS total_gmv,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    sum(gmv)::DOUBLE / (SELECT nullif(sum(gmv), 0) FROM sales_lines) AS gmv_share
FROM sales_lines
WHERE gmv IS NOT NULL AND category IS NOT NULL
GROUP BY category
QUALIFY position <= 10
