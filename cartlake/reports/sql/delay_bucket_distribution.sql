-- uses: mart_delivery
SELECT
    CASE WHEN delay_days <= -7 THEN 1 WHEN delay_days <= 0 THEN 2 WHEN delay_days <= 3 THEN 3
        WHEN delay_days <= 7 THEN 4 ELSE 5 END AS bucket_no,
    delay_bucket,
    count(*) AS deliveries,
    count(*) FILTER (order_estimated_delivery_date IS NULL) AS without_estimate,
    count(*) / (SELECT count(*) FROM mart_delivery) AS share
FROM mart_delivery
GROUP BY 1, 2
