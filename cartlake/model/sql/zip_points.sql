SELECT
    *,
    sum(state_rows) OVER (PARTITION BY zip_code_prefix)::BIGINT AS total_rows,
    count(state) OVER (PARTITION BY zip_code_prefix) AS state_count
FROM (
    SELECT
        lpad(geolocation_zip_code_prefix, 5, '0') AS zip_code_prefix,
        upper(trim(geolocation_state, ' ')) AS state,
        avg(geolocation_lat) AS lat,
        avg(geolocation_lng) AS lng,
        count(*) AS state_rows
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY
    row_number() OVER (PARTITION BY zip_code_prefix ORDER BY state_rows DESC, state NULLS LAST) = 1
