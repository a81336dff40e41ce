-- uses: mart_delivery
SELECT
    (floor(km / 100) * 100)::INT AS band_km,
    count(*) AS deliveries,
    avg(km) AS avg_distance_km,
    avg(total_freight::DOUBLE) AS avg_freight,
    avg(delivery_time_days) AS avg_delivery_days,
    avg(is_on_time::INT) AS on_time_rate
FROM (
    SELECT *, 2 * 6371 * asin(sqrt(
        sin(radians(customer_lat - seller_lat) / 2) ** 2
        + cos(radians(customer_lat)) * cos(radians(seller_lat))
            * sin(radians(customer_lng - seller_lng) / 2) ** 2
    )) AS km
    FROM mart_delivery
)
GROUP BY band_km
