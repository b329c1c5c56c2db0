-- Every customer's score and decile under each model set.
-- uses: contributions
WITH scores AS (
    SELECT
        sets_back, customer_id, segment,
        1 / (1 + exp(-any_value(intercept) - sum(contribution ORDER BY feature))) AS propensity_score
    FROM contributions
    GROUP BY ALL
)
SELECT
    *,
    greatest(1, ceil(10 * (rank() OVER ranking - 1) / nullif(count(*) OVER (PARTITION BY sets_back) - 1, 0)))::INT
        AS decile
FROM scores
WINDOW ranking AS (PARTITION BY sets_back ORDER BY propensity_score)
