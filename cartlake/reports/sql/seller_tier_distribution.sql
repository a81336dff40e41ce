-- uses: mart_seller_performance
SELECT
    seller_tier,
    count(*) AS seller_months,
    count(*) / (SELECT count(*) FROM mart_seller_performance) AS share,
    count(DISTINCT seller_id) AS sellers,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    avg(on_time_rate) AS avg_on_time_rate,
    avg(avg_review_score) AS avg_review_score
FROM mart_seller_performance
GROUP BY seller_tier
