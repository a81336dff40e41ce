SELECT
    count(*) FILTER (regexp_full_match(coalesce(review_comment_message, ''), ' *'))
        AS without_comment,
    count(*) AS total_reviews
FROM order_reviews
