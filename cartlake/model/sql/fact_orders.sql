-- uses: timed_orders
WITH items AS (
    SELECT
        order_id,
        count(*) AS total_items,
        sum(price) AS total_price,
        sum(freight_value) AS total_freight,
        count(DISTINCT seller_id) AS total_sellers,
        count(DISTINCT product_id) AS total_products
    FROM order_items
    GROUP BY order_id
), payments AS (
    SELECT
        order_id,
        sum(payment_value) AS total_payment_value,
        max(payment_installments) AS max_installments,
        coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types
    FROM order_payments
    GROUP BY order_id
), reviews AS (
    SELECT order_id, avg(review_score) AS avg_review_score, min(review_score) AS min_review_score
    FROM order_reviews
    GROUP BY order_id
)
SELECT
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    items.* EXCLUDE (order_id), payments.* EXCLUDE (order_id), reviews.* EXCLUDE (order_id),
    approval_time_hours, delivery_time_days, estimated_delivery_days, delay_days,
    is_on_time, has_invalid_dates, order_year_month
FROM timed_orders
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN reviews USING (order_id)
