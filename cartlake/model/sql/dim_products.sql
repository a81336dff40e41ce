SELECT DISTINCT
    product_id,
    product_category_name,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    product_photos_qty,
    coalesce(p.product_weight_g, 0) AS product_weight_g,
    coalesce(p.product_length_cm, 0) AS product_length_cm,
    coalesce(p.product_height_cm, 0) AS product_height_cm,
    coalesce(p.product_width_cm, 0) AS product_width_cm,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english,
    coalesce(p.product_length_cm * p.product_height_cm * p.product_width_cm, 0)
        AS product_volume_cm3,
    coalesce(p.product_weight_g > 0 AND product_volume_cm3 > 0, false) AS has_physical_info
FROM products p
LEFT JOIN category_translation USING (product_category_name)
