-- uses: sales_orders, mart_delivery
WITH purchases AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp AS purchased
    FROM sales_orders
    JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND purchased IS NOT NULL
), first_orders AS (
    SELECT customer_unique_id AS person, order_id, max(purchased) OVER () AS latest_purchase
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased, order_id) = 1
), followed AS (
    SELECT
        person,
        if(delay_days IS NULL, NULL, delay_bucket) AS delay_bucket,
        order_delivered_customer_date AS received,
        received + INTERVAL 180 DAYS AS deadline
    FROM first_orders
    JOIN mart_delivery USING (order_id)
    WHERE deadline <= latest_purchase
), returned AS (
    SELECT DISTINCT person AS returning_person
    FROM followed
    JOIN purchases ON customer_unique_id = person AND purchased > received AND purchased <= deadline
)
SELECT
    delay_bucket,
    count(*) AS persons,
    count(returning_person) AS returning_persons,
    returning_persons / persons AS repurchase_rate
FROM followed
LEFT JOIN returned ON returning_person = person
GROUP BY delay_bucket
