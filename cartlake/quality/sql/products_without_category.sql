SELECT
    count(*) AS total_products,
    count(*) FILTER (product_category_name IS NULL) AS without_category,
    count(product_category_name) FILTER (product_category_name_english IS NULL)
        AS without_translation,
    count(DISTINCT product_category_name) FILTER (product_category_name_english IS NULL)
        AS untranslated_categories
FROM products
LEFT JOIN category_translation USING (product_category_name)
