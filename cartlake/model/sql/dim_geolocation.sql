-- uses: city_names
SELECT
    lpad(geolocation_zip_code_prefix, 5, '0') AS geolocation_zip_code_prefix,
    upper(trim(geolocation_state, ' ')) AS geolocation_state,
    avg(geolocation_lat) AS geolocation_lat,
    avg(geolocation_lng) AS geolocation_lng,
    first(cleaned_city ORDER BY mentions DESC, city DESC NULLS LAST) AS geolocation_city
FROM (
    SELECT *, count(geolocation_city) OVER address AS mentions
    FROM geolocation
    WINDOW address AS (
        PARTITION BY geolocation_zip_code_prefix, geolocation_state, geolocation_city
    )
)
LEFT JOIN city_names ON city = geolocation_city
GROUP BY 1, 2
