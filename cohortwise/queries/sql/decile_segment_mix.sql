-- uses: score_with_saved_models
SELECT
    *,
    n_customers / sum(n_customers) OVER (PARTITION BY segment) AS share_of_segment,
    n_customers / sum(n_customers) OVER (PARTITION BY decile) AS share_of_decile
FROM (
    SELECT coalesce(crm_customers.segment, -1) AS segment, coalesce(decile, 0) AS decile, count(*) AS n_customers
    FROM customer_features
    LEFT JOIN crm_customers USING (customer_id)
    LEFT JOIN score_with_saved_models USING (customer_id)
    GROUP BY ALL
)
