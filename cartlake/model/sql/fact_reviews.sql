SELECT
    *,
    CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
        ELSE 'negative' END AS review_sentiment,
    coalesce(regexp_matches(review_comment_message, '[^ ]'), false) AS has_comment,
    date_diff('second', review_creation_date, review_answer_timestamp) / 3600 AS response_time_hours
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY
        review_answer_timestamp DESC NULLS LAST,
        order_id DESC NULLS LAST,
        review_score DESC NULLS LAST,
        review_comment_title DESC NULLS LAST,
        review_comment_message DESC NULLS LAST,
        review_creation_date DESC NULLS LAST
) = 1
