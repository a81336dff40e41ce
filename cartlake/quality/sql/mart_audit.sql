-- uses: fact_orders, fact_reviews, sales_orders
-- uses: mart_sales, mart_delivery, mart_satisfaction, mart_seller_performance
WITH sold AS (
    SELECT * FROM order_items SEMI JOIN sales_orders USING (order_id)
), delivered AS (
    SELECT * FROM fact_orders WHERE order_status = 'delivered' AND NOT has_invalid_dates
), dispatched AS (
    SELECT * FROM fact_orders WHERE order_status IN ('delivered', 'shipped')
), controls (mart, control, expected, found) AS (
    SELECT 'mart_sales', 'surplus_rows', 0, count(*) - count(DISTINCT (
        order_year_month, customer_state, customer_city, product_category_name_english, order_status
    )) FROM mart_sales
    UNION ALL SELECT 'mart_sales', 'total_items_sold',
        (SELECT count(*) FROM sold), sum(total_items_sold) FROM mart_sales
    UNION ALL SELECT 'mart_sales', 'total_revenue',
        (SELECT sum(price) FROM sold), sum(total_revenue) FROM mart_sales
    UNION ALL SELECT 'mart_sales', 'total_freight_revenue',
        (SELECT sum(freight_value) FROM sold), sum(total_freight_revenue) FROM mart_sales
    UNION ALL SELECT 'mart_sales', 'total_gmv',
        (SELECT sum(price + freight_value) FROM sold), sum(total_gmv) FROM mart_sales
    UNION ALL SELECT 'mart_delivery', 'row_count',
        (SELECT count(*) FROM delivered), count(*) FROM mart_delivery
    UNION ALL SELECT 'mart_delivery', 'surplus_rows',
        0, count(*) - count(DISTINCT order_id) FROM mart_delivery
    UNION ALL SELECT 'mart_delivery', 'total_items',
        (SELECT sum(total_items) FROM delivered), sum(total_items) FROM mart_delivery
    UNION ALL SELECT 'mart_delivery', 'total_freight',
        (SELECT sum(total_freight) FROM delivered), sum(total_freight) FROM mart_delivery
    UNION ALL SELECT 'mart_satisfaction', 'row_count',
        (SELECT count(*) FROM fact_reviews), count(*) FROM mart_satisfaction
    UNION ALL SELECT 'mart_satisfaction', 'surplus_rows',
        0, count(*) - count(DISTINCT [review_id]) FROM mart_satisfaction
    UNION ALL SELECT 'mart_satisfaction', 'review_score',
        (SELECT sum(review_score) FROM fact_reviews), sum(review_score) FROM mart_satisfaction
    UNION ALL SELECT 'mart_seller_performance', 'surplus_rows',
        0, count(*) - count(DISTINCT (seller_id, order_year_month)) FROM mart_seller_performance
    UNION ALL SELECT 'mart_seller_performance', 'total_revenue',
        (SELECT sum(total_price) FROM dispatched), sum(total_revenue) FROM mart_seller_performance
    UNION ALL SELECT 'mart_seller_performance', 'total_freight',
        (SELECT sum(total_freight) FROM dispatched), sum(total_freight) FROM mart_seller_performance
)
SELECT *, expected = found AS passed
FROM (
    SELECT
        mart,
        control,
        coalesce(expected, 0)::DECIMAL(30, 2) AS expected,
        coalesce(found, 0)::DECIMAL(30, 2) AS found
    FROM controls
)
