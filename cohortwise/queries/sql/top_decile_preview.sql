-- uses: score_with_saved_models
SELECT row_number() OVER (ORDER BY segment, customer_id)::INT AS position, *
FROM score_with_saved_models
WHERE decile = 10
QUALIFY position <= 10
