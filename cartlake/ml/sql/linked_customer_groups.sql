WITH RECURSIVE authors AS (
    SELECT DISTINCT review_id, customer_unique_id AS person
    FROM order_reviews
    JOIN shop_orders USING (order_id)
    JOIN customers USING (customer_id)
), links AS (
    SELECT DISTINCT a.person AS one, b.person AS other
    FROM authors a
    JOIN authors b ON a.review_id = b.review_id AND a.person <> b.person
), reach (person, reached) AS (
    SELECT customer_unique_id, customer_unique_id
    FROM customers
    WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT person, other FROM reach JOIN links ON one = reached
)
SELECT
    person AS customer_unique_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS group_size
FROM reach
GROUP BY person
