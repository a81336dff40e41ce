SELECT
    * EXCLUDE (imputed_count),
    product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
    imputed_count
FROM (
    SELECT
        product_id,
        product_category_name,
        coalesce(product_weight_g, median(product_weight_g) OVER peers, 0) AS product_weight_g,
        coalesce(product_length_cm, median(product_length_cm) OVER peers, 0) AS product_length_cm,
        coalesce(product_height_cm, median(product_height_cm) OVER peers, 0) AS product_height_cm,
        coalesce(product_width_cm, median(product_width_cm) OVER peers, 0) AS product_width_cm,
        (p.product_weight_g IS NULL)::INT + (p.product_length_cm IS NULL)::INT
            + (p.product_height_cm IS NULL)::INT + (p.product_width_cm IS NULL)::INT
            AS imputed_count
    FROM (SELECT DISTINCT * FROM products) p
    WINDOW peers AS (PARTITION BY product_category_name)
)
