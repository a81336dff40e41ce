-- uses: timed_orders
SELECT
    seller_id,
    count(*) AS shipments,
    count(*) FILTER (hours_late > 0) AS late_dispatches,
    late_dispatches / shipments AS late_dispatch_rate,
    avg(hours_late) FILTER (hours_late > 0) AS avg_hours_late,
    count(*) FILTER (delay_days > 0) AS late_deliveries,
    count(*) FILTER (delay_days > 0 AND hours_late > 0) AS late_both
FROM (
    SELECT
        seller_id,
        delay_days,
        date_diff('second', min(shipping_limit_date), order_delivered_carrier_date) / 3600
            AS hours_late
    FROM order_items
    JOIN timed_orders USING (order_id)
    GROUP BY order_id, seller_id, delay_days, order_delivered_carrier_date
)
WHERE seller_id IS NOT NULL AND hours_late IS NOT NULL
GROUP BY seller_id
