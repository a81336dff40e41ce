-- uses: sales_lines
WITH sold AS (
    SELECT category, date_trunc('month', order_purchase_timestamp) AS first_day, sum(gmv) AS gmv
    FROM sales_lines
    WHERE category IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND gmv IS NOT NULL
    GROUP BY 1, 2
), history AS (
    SELECT category, latest, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH)) first_day
    FROM (
        SELECT DISTINCT category, min(first_day) OVER () earliest, max(first_day) OVER () latest
        FROM sold
    )
), lines AS (
    SELECT
        category,
        latest,
        if(count(*) = 1, 0, regr_slope(y, x)) AS slope,
        if(count(*) = 1, avg(y), regr_intercept(y, x)) AS intercept,
        unnest([1, 2, 3]) AS ahead
    FROM (
        SELECT *, date_diff('month', latest, first_day) AS x, coalesce(gmv, 0)::DOUBLE AS y
        FROM history
        LEFT JOIN sold USING (category, first_day)
    )
    GROUP BY category, latest
)
SELECT
    category,
    strftime(latest + to_months(ahead), '%Y-%m') AS forecast_month,
    greatest(intercept + slope * ahead, 0) AS forecast_gmv,
    slope AS monthly_slope
FROM lines
