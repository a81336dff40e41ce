WITH points AS (
    SELECT
        lpad(geolocation_zip_code_prefix, 5, '0') AS zip_code_prefix,
        geolocation_lat AS lat,
        geolocation_lng AS lng
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND isfinite(lat) AND isfinite(lng)
), distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(
        sin(radians(lat - median_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(median_lat)) * sin(radians(lng - median_lng) / 2) ** 2
    )) AS km
    FROM points
    JOIN (
        SELECT zip_code_prefix, median(lat) AS median_lat, median(lng) AS median_lng
        FROM points
        GROUP BY zip_code_prefix
    ) USING (zip_code_prefix)
)
SELECT
    zip_code_prefix, median_lat, median_lng,
    count(*) AS point_count,
    count(*) FILTER (km > 50) AS outlier_count,
    max(km) AS max_distance_km
FROM distances
GROUP BY 1, 2, 3
HAVING outlier_count > 0
