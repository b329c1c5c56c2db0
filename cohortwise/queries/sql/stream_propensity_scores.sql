-- uses: feature_values, model_terms
SELECT
    customer_id,
    segment,
    scored_as_of,
    1 / (1 + exp(
        -any_value(intercept)
        - sum(coefficient * (if(feature = 'recency', 0, value) - model_terms.mean) / model_terms.scale)
    )) AS propensity_score
FROM feature_values
JOIN model_terms USING (segment, feature)
JOIN (SELECT customer_id, max(transaction_date) AS scored_as_of FROM bank_transactions GROUP BY ALL) USING (customer_id)
WHERE segment != -1 AND sets_back = 0
GROUP BY ALL
