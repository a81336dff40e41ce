-- uses: customer_addresses
SELECT *, count(customer_unique_id) OVER (PARTITION BY customer_unique_id) > 1 AS is_repeat_customer
FROM customer_addresses
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) = 1
