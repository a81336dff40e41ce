-- uses: sales_orders
WITH journeys AS (
    SELECT
        order_year_month,
        order_purchase_timestamp::DATE AS placed_on,
        order_delivered_customer_date::DATE AS received_on
    FROM sales_orders
    WHERE placed_on IS NOT NULL
        AND if(received_on IS NULL, order_status <> 'delivered', received_on >= placed_on)
), observed AS (
    SELECT
        order_year_month,
        received_on IS NOT NULL AS has_arrived,
        (coalesce(received_on, max(placed_on) OVER ()) - placed_on)::INT AS days_observed
    FROM journeys
), steps AS (
    SELECT
        order_year_month,
        days,
        count(*) AS waiting,
        count(*) FILTER (has_arrived AND days_observed = days) AS received
    FROM (SELECT DISTINCT order_year_month, days_observed AS days FROM observed WHERE has_arrived)
    JOIN observed USING (order_year_month)
    WHERE days_observed >= days
    GROUP BY order_year_month, days
)
SELECT
    *,
    1 - product(1 - received / waiting) OVER (PARTITION BY order_year_month ORDER BY days)
        AS arrived_share
FROM steps
