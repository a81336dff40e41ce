-- uses: mart_delivery
SELECT
    delivery_route,
    count(*) AS deliveries,
    avg(is_on_time::INT) AS on_time_rate,
    avg(estimated_delivery_days) AS avg_promised_days,
    list_sort(list(ceil(delivery_time_days)::INT))[(90 * count(*) + 99) // 100] AS days_to_promise,
    count(*) < 10 AS few_deliveries
FROM mart_delivery
WHERE seller_state <> '' AND customer_state <> ''
GROUP BY delivery_route
