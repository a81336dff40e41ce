-- uses: sales_lines
WITH monthly AS (
    SELECT
        date_trunc('month', order_purchase_timestamp) AS first_day,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(gmv), 0) AS gmv
    FROM sales_lines
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY first_day
)
SELECT
    strftime(m.first_day, '%Y-%m') AS order_year_month,
    m.total_orders,
    m.gmv AS total_gmv,
    earlier.gmv AS previous_gmv,
    if(earlier.gmv > 0, (m.gmv - earlier.gmv)::DOUBLE / earlier.gmv, NULL) AS growth,
    sum(m.gmv) OVER (ORDER BY m.first_day) AS cumulative_gmv
FROM monthly m
LEFT JOIN monthly earlier ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
