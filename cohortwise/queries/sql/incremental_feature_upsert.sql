-- uses: customer_features
WITH loads AS (
    SELECT
        customer_id,
        greatest(4 - date_diff('microsecond', loaded_at, max(loaded_at) OVER ()) // (7 * 86400000000), 0)::INT AS number
    FROM bank_transactions
)
SELECT *
FROM customer_features
JOIN (SELECT customer_id, min(number) AS first_load, max(number) AS last_load FROM loads GROUP BY ALL)
    USING (customer_id)
