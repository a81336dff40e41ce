-- Every city as written, trimmed and with each word title-cased.
SELECT
    city,
    array_to_string(
        list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])),
        ' '
    ) AS cleaned_city
FROM (
    SELECT customer_city AS city FROM customers
    UNION SELECT seller_city FROM sellers
    UNION SELECT geolocation_city FROM geolocation
)
