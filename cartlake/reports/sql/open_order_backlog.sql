-- uses: sales_orders, dim_calendar
WITH journeys AS (
    SELECT
        order_purchase_timestamp::DATE AS placed_on,
        order_delivered_customer_date::DATE AS received_on,
        order_estimated_delivery_date::DATE AS promised_on
    FROM sales_orders
    WHERE if(received_on IS NULL, order_status <> 'delivered', received_on >= placed_on)
)
SELECT
    date_reference,
    count(*) FILTER (placed_on = date_reference) AS placed,
    count(*) FILTER (received_on = date_reference) AS received,
    count(placed_on) FILTER (received_on IS NULL OR received_on > date_reference) AS open_orders,
    count(*) FILTER (
        (received_on IS NULL OR received_on > date_reference) AND promised_on < date_reference
    ) AS overdue_orders
FROM dim_calendar
LEFT JOIN journeys ON placed_on <= date_reference
GROUP BY date_reference
