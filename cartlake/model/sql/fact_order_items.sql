SELECT
    *,
    price + freight_value AS gmv,
    freight_value = 0 AS is_free_shipping,
    if(gmv > 0, freight_value::DOUBLE / gmv, 0) AS freight_pct
FROM order_items
