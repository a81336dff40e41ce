-- uses: sales_lines, dim_sellers, zip_points
SELECT
    product_weight_g / 1000 AS kg,
    product_volume_cm3 / 1000 AS litres,
    2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    )) AS km,
    freight_value::DOUBLE AS freight
FROM sales_lines
JOIN dim_sellers USING (seller_id)
JOIN zip_points a ON a.zip_code_prefix = seller_zip_code_prefix
JOIN zip_points b ON b.zip_code_prefix = customer_zip_code_prefix
WHERE freight_value > 0 AND has_physical_info AND km IS NOT NULL
