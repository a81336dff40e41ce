-- uses: gold_sizes
SELECT
    table_name, row_count, column_count,
    list_min(month_keys) AS first_month,
    list_max(month_keys) AS last_month
FROM gold_sizes
