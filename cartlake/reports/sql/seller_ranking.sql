-- uses: mart_seller_performance
SELECT
    order_year_month,
    side,
    row_number() OVER (
        PARTITION BY order_year_month, side
        ORDER BY
            round(avg_review_score, 6) * if(side = 'best', -1, 1),
            total_orders DESC,
            total_revenue DESC NULLS LAST,
            seller_id
    )::INT AS position,
    seller_id, avg_review_score, on_time_rate, total_orders, total_revenue, seller_tier
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM mart_seller_performance)
WHERE seller_id IS NOT NULL AND order_year_month IS NOT NULL AND avg_review_score IS NOT NULL
QUALIFY position <= 10
