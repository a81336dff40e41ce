-- uses: mart_sales, mart_delivery, mart_satisfaction, mart_seller_performance
SELECT
    'mart_sales' AS table_name,
    count(*) AS row_count,
    17 AS column_count,
    list(DISTINCT order_year_month) AS month_keys
FROM mart_sales
UNION ALL SELECT 'mart_delivery', count(*), 22, list(DISTINCT order_year_month)
    FROM mart_delivery
UNION ALL SELECT 'mart_satisfaction', count(*), 17, list(DISTINCT order_year_month)
    FROM mart_satisfaction
UNION ALL SELECT 'mart_seller_performance', count(*), 13, list(DISTINCT order_year_month)
    FROM mart_seller_performance
