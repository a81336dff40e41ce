-- uses: city_names
SELECT DISTINCT
    seller_id,
    lpad(seller_zip_code_prefix, 5, '0') AS seller_zip_code_prefix,
    cleaned_city AS seller_city,
    upper(trim(seller_state, ' ')) AS seller_state
FROM sellers
LEFT JOIN city_names ON city = seller_city
