-- uses: customer_addresses
WITH marked AS (
    SELECT
        customer_unique_id, customer_zip_code_prefix, order_purchase_timestamp, order_id,
        row_number() OVER life = 1
            OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER life
            AS starts_period
    FROM shop_orders
    JOIN customer_addresses USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    WINDOW life AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
), numbered AS (
    SELECT *, sum(starts_period::INT) OVER life::INT AS period_no
    FROM marked
    WINDOW life AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT
    customer_unique_id,
    period_no,
    customer_zip_code_prefix,
    min(order_purchase_timestamp) AS valid_from,
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS total_orders
FROM numbered
GROUP BY customer_unique_id, period_no, customer_zip_code_prefix
