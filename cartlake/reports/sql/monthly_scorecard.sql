-- uses: dim_calendar, mart_sales, mart_delivery, mart_satisfaction, mart_seller_performance
SELECT
    order_year_month,
    coalesce(gmv, 0) AS total_gmv,
    coalesce(delivered, 0) AS deliveries,
    on_time_rate,
    avg_delivery_days,
    coalesce(reviewed, 0) AS reviews,
    nps,
    coalesce(active, 0) AS active_sellers,
    coalesce(critical, 0) AS critical_sellers
FROM (SELECT DISTINCT order_year_month FROM dim_calendar)
LEFT JOIN (
    SELECT order_year_month, sum(total_gmv) AS gmv FROM mart_sales GROUP BY 1
) USING (order_year_month)
LEFT JOIN (
    SELECT
        order_year_month,
        count(*) AS delivered,
        avg(is_on_time::INT) AS on_time_rate,
        avg(delivery_time_days) AS avg_delivery_days
    FROM mart_delivery
    GROUP BY 1
) USING (order_year_month)
LEFT JOIN (
    SELECT order_year_month, count(*) AS reviewed, avg(nps_score_contribution) AS nps
    FROM mart_satisfaction
    GROUP BY 1
) USING (order_year_month)
LEFT JOIN (
    SELECT
        order_year_month,
        count(seller_id) AS active,
        count(seller_id) FILTER (seller_tier = 'Crítico') AS critical
    FROM mart_seller_performance
    GROUP BY 1
) USING (order_year_month)
