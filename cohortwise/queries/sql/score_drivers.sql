-- uses: contributions
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY abs(contribution) DESC, feature)::INT AS position,
    segment,
    feature,
    value AS feature_value,
    contribution
FROM contributions
WHERE sets_back = 0
QUALIFY position <= 3
