-- uses: mart_delivery
SELECT
    customer_state, order_year_month,
    count(*) AS deliveries,
    count(*) FILTER (delay_days > 0) AS late_deliveries,
    avg(is_on_time::INT) AS on_time_rate,
    avg(delivery_time_days) AS avg_delivery_days,
    avg(estimated_delivery_days) AS avg_estimated_days,
    avg(delay_days) AS avg_delay_days
FROM mart_delivery
GROUP BY customer_state, order_year_month
