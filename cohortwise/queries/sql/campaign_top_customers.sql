-- uses: score_with_saved_models
SELECT
    customer_id,
    row_number() OVER (ORDER BY propensity_score DESC, customer_id)::INT AS position,
    * EXCLUDE (customer_id)
FROM score_with_saved_models
QUALIFY position <= 1000
