-- uses: sales_lines
WITH shares AS (
    SELECT
        category,
        seller_id,
        sum(price) AS revenue,
        revenue::DOUBLE / sum(revenue) OVER (PARTITION BY category) AS share
    FROM sales_lines
    WHERE category IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY category, seller_id
    HAVING revenue > 0
)
SELECT
    category,
    count(*) AS sellers,
    sum(revenue)::DECIMAL(30, 2) AS total_revenue,
    first(seller_id ORDER BY revenue DESC, seller_id) AS top_seller_id,
    max(share) AS top_seller_share,
    1 / sum(share * share) AS effective_sellers
FROM shares
GROUP BY category
