-- uses: sales_orders
WITH purchases AS (
    SELECT
        customer_unique_id AS person,
        order_purchase_timestamp AS purchased,
        date_trunc('month', min(purchased) OVER (PARTITION BY person)) AS cohort
    FROM sales_orders
    JOIN customers USING (customer_id)
    WHERE person IS NOT NULL AND purchased IS NOT NULL
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, purchased)::INT AS months_since,
    count(DISTINCT person) AS active_persons,
    count(*) AS total_orders,
    cohort_size,
    active_persons / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY 1) USING (cohort)
GROUP BY 1, 2, cohort_size
