-- uses: sales_lines, dim_calendar
SELECT
    *,
    avg(total_gmv::DOUBLE) OVER (ORDER BY date_reference ROWS 6 PRECEDING) AS gmv_7d_avg,
    sum(total_gmv) OVER (PARTITION BY date_trunc('month', date_reference) ORDER BY date_reference)
        AS gmv_month_to_date
FROM (
    SELECT
        date_reference, count(DISTINCT order_id) AS total_orders, coalesce(sum(gmv), 0) AS total_gmv
    FROM dim_calendar
    LEFT JOIN sales_lines ON order_purchase_timestamp::DATE = date_reference
    GROUP BY date_reference
)
