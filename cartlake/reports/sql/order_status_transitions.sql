-- uses: order_status_history
SELECT
    earlier.order_status AS from_status,
    later.order_status AS to_status,
    count(*) AS moves,
    avg(date_diff('second', earlier.valid_from, earlier.valid_to) / 3600) AS avg_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.order_status) AS share
FROM order_status_history AS earlier
JOIN order_status_history AS later
    ON later.order_id = earlier.order_id AND later.period_no = earlier.period_no + 1
GROUP BY earlier.order_status, later.order_status
