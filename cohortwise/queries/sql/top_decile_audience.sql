-- uses: score_with_saved_models, segment_profiles
SELECT
    customer_id,
    segment,
    segment_name,
    propensity_score,
    row_number() OVER (PARTITION BY segment ORDER BY propensity_score DESC, customer_id) AS position
FROM score_with_saved_models JOIN segment_profiles USING (segment)
WHERE decile = 10
