-- uses: newest_order_versions
WITH fed AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM newest_order_versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
), held AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
), differences AS (
    SELECT order_id, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM fed
    JOIN held USING (order_id, column_name)
    WHERE fed.value IS DISTINCT FROM held.value
    GROUP BY order_id
)
SELECT order_id, updated_at, 'differs' AS finding, differing_columns
FROM newest_order_versions
JOIN differences USING (order_id)
UNION ALL
SELECT order_id, updated_at, 'missing', NULL
FROM newest_order_versions
ANTI JOIN shop_orders USING (order_id)
