-- uses: sales_lines
WITH ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS position,
        sum(revenue) OVER ranking::DECIMAL(30, 2) AS so_far,
        sum(revenue) OVER ()::DECIMAL(30, 2) AS total
    FROM (SELECT product_id, sum(price)::DECIMAL(30, 2) AS revenue FROM sales_lines GROUP BY 1)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, revenue, position,
    so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN so_far - revenue < total * 0.80 THEN 'A' WHEN so_far - revenue < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
