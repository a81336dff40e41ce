-- uses: sales_lines
SELECT
    *,
    total_revenue::DOUBLE / total_orders AS avg_ticket,
    total_gmv::DOUBLE / nullif(sum(total_gmv) OVER (), 0) AS gmv_share,
    rank() OVER (ORDER BY total_gmv DESC)::INT AS gmv_rank
FROM (
    SELECT
        customer_state,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(gmv), 0) AS total_gmv,
        coalesce(sum(price), 0) AS total_revenue
    FROM sales_lines
    GROUP BY customer_state
)
