-- uses: mart_delivery
SELECT
    row_number() OVER (ORDER BY on_time_rate, deliveries DESC, delivery_route)::INT AS position, *
FROM (
    SELECT
        delivery_route,
        count(*) AS deliveries,
        avg(is_on_time::INT) AS on_time_rate,
        avg(delay_days) AS avg_delay_days,
        avg(delivery_time_days) AS avg_delivery_days
    FROM mart_delivery
    WHERE order_estimated_delivery_date IS NOT NULL AND seller_state <> '' AND customer_state <> ''
    GROUP BY delivery_route
    HAVING count(*) >= 10
)
QUALIFY position <= 10
