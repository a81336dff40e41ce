-- uses: mart_seller_performance
WITH tiers AS (
    SELECT seller_id, strptime(order_year_month, '%Y-%m') AS first_day, seller_tier
    FROM mart_seller_performance
    WHERE seller_id IS NOT NULL AND order_year_month IS NOT NULL
)
SELECT
    earlier.seller_tier AS from_tier,
    coalesce(later.seller_tier, 'inactive') AS to_tier,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.seller_tier) AS share
FROM tiers earlier
LEFT JOIN tiers later
    ON later.seller_id = earlier.seller_id
    AND later.first_day = earlier.first_day + INTERVAL 1 MONTH
WHERE earlier.first_day < (SELECT max(first_day) FROM tiers)
GROUP BY 1, 2
