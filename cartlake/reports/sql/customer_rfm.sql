-- uses: sales_lines
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_unique_id,
        date_diff(
            'day', max(order_purchase_timestamp), max(max(order_purchase_timestamp)) OVER ()
        )::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(gmv), 0) AS monetary
    FROM sales_lines
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)
