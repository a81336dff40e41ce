-- uses: mart_satisfaction
SELECT
    main_category,
    count(*) AS reviews,
    avg(review_score) AS avg_score,
    count(*) FILTER (review_score >= 4) AS positive,
    count(*) FILTER (review_score = 3) AS neutral,
    reviews - positive - neutral AS negative,
    avg(nps_score_contribution) AS nps
FROM mart_satisfaction
GROUP BY main_category
