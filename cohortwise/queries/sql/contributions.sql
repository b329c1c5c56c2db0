-- What each feature adds to each customer's log-odds under each model set.
-- uses: feature_values, model_terms
SELECT
    sets_back, customer_id, segment, intercept, feature, value,
    coefficient * (value - model_terms.mean) / model_terms.scale AS contribution
FROM feature_values JOIN model_terms USING (segment, feature)
WHERE segment != -1
