-- uses: mart_seller_performance, mart_satisfaction
SELECT
    seller_id, s.order_year_month, seller_tier, total_orders, total_revenue,
    count(nps_category) AS reviews,
    count(*) FILTER (nps_category = 'detractor') AS detractors,
    avg(nps_score_contribution) AS nps
FROM mart_seller_performance s
LEFT JOIN mart_satisfaction r
    ON main_seller_id = seller_id AND r.order_year_month = s.order_year_month
WHERE seller_id IS NOT NULL AND s.order_year_month IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
