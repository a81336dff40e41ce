-- uses: sales_lines
WITH baskets AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY category) AS holding,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, category FROM sales_lines WHERE category IS NOT NULL)
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS pair_orders,
    a.holding AS orders_a,
    b.holding AS orders_b,
    count(*) / a.all_baskets AS support,
    count(*) * a.all_baskets / (a.holding * b.holding) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.holding, b.holding, a.all_baskets
