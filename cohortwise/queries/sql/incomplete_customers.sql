-- uses: customer_features
SELECT customer_id, feature, n_transactions
FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM customer_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
JOIN (SELECT customer_id, count(*) AS n_transactions FROM bank_transactions GROUP BY ALL) USING (customer_id)
WHERE value IS NULL
