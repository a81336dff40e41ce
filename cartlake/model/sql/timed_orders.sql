SELECT
    * REPLACE (lower(trim(order_status, ' ')) AS order_status),
    date_diff('second', order_purchase_timestamp, order_approved_at) / 3600 AS approval_time_hours,
    date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400
        AS delivery_time_days,
    date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 86400
        AS estimated_delivery_days,
    date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400
        AS delay_days,
    delay_days <= 0 AS is_on_time,
    delivery_time_days < 0 AS has_invalid_dates,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month
FROM shop_orders
