-- uses: mart_satisfaction
SELECT
    if(grouping(period) = 1, 'all', period) AS order_year_month,
    count(*) AS reviews,
    count(*) FILTER (review_score >= 5) AS promoters,
    count(*) FILTER (review_score = 4) AS passives,
    reviews - promoters - passives AS detractors,
    100 * (promoters - detractors) / nullif(reviews, 0) AS nps,
    avg(review_score) AS avg_score
FROM (SELECT review_score, order_year_month AS period FROM mart_satisfaction)
GROUP BY ROLLUP (period)
