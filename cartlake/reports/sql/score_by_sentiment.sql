-- uses: mart_satisfaction
SELECT
    review_sentiment,
    count(*) AS reviews,
    count(*) / (SELECT count(*) FROM mart_satisfaction) AS share,
    avg(has_comment::INT) AS comment_rate,
    avg(review_score) AS avg_score,
    avg(response_time_hours) AS avg_response_hours,
    avg(is_on_time::INT) AS on_time_rate
FROM mart_satisfaction
GROUP BY review_sentiment
