-- uses: gold_sizes
SELECT
    'analytics.' || table_name AS published_name,
    row_count, column_count,
    coalesce(list_count(month_keys), 0) AS month_count
FROM gold_sizes
