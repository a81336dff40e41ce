SELECT
    d::DATE AS date_reference,
    year(d)::INT AS year,
    quarter(d)::INT AS quarter,
    month(d)::INT AS month,
    day(d)::INT AS day_of_month,
    isodow(d)::INT AS day_of_week,
    isodow(d) >= 6 AS is_weekend,
    strftime(d, '%Y-%m') AS order_year_month
FROM (
    SELECT unnest(generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY
    )) AS d
    FROM shop_orders
)
