-- uses: dim_calendar
WITH days AS (
    SELECT date_reference, day_of_week, count(order_id) AS total_orders
    FROM dim_calendar
    LEFT JOIN shop_orders ON order_purchase_timestamp::DATE = date_reference
    GROUP BY date_reference, day_of_week
)
SELECT
    date_reference,
    total_orders,
    median(total_orders::DOUBLE) OVER (
        PARTITION BY day_of_week ORDER BY date_reference ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS usual_orders,
    if(total_orders < usual_orders, 'too_few', 'too_many') AS finding
FROM days
QUALIFY (total_orders >= 1.5 * usual_orders OR usual_orders >= 1.5 * total_orders)
    AND abs(total_orders - usual_orders) > 3 * sqrt(greatest(usual_orders, 1))
