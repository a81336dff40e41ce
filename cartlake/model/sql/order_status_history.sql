WITH versions AS (
    SELECT DISTINCT order_id, update_id, updated_at, lower(trim(order_status, ' ')) AS order_status
    FROM order_updates
), marked AS (
    SELECT
        *,
        row_number() OVER life = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER life
            AS starts_period
    FROM versions
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at, update_id)
), numbered AS (
    SELECT *, sum(starts_period::INT) OVER life::INT AS period_no
    FROM marked
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at, update_id)
)
SELECT
    order_id,
    period_no,
    order_status,
    min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS version_count
FROM numbered
GROUP BY order_id, period_no, order_status
