-- uses: mart_satisfaction
SELECT
    grouping(customer_state) = 1 AS is_total,
    customer_state,
    count(*) AS reviews,
    CASE WHEN count(DISTINCT review_score) > 1 AND count(DISTINCT delay_days) > 1
        THEN corr(review_score, delay_days) END AS correlation,
    avg(review_score) FILTER (delay_days <= 0) AS avg_score_on_time,
    avg(review_score) FILTER (delay_days > 0) AS avg_score_late
FROM mart_satisfaction
WHERE review_score IS NOT NULL AND delay_days IS NOT NULL
GROUP BY ROLLUP (customer_state)
