-- uses: city_names
SELECT
    customer_id,
    customer_unique_id,
    lpad(customer_zip_code_prefix, 5, '0') AS customer_zip_code_prefix,
    cleaned_city AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state
FROM customers
LEFT JOIN city_names ON city = customer_city
