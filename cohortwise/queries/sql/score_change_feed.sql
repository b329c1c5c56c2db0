-- uses: scores_by_model_set
SELECT
    customer_id,
    segment,
    CASE WHEN old_decile IS NULL THEN 'insert' WHEN new_decile IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_decile,
    new_decile
FROM (
    SELECT
        customer_id,
        segment,
        max(decile) FILTER (sets_back = 1) AS old_decile,
        max(decile) FILTER (sets_back = 0) AS new_decile
    FROM scores_by_model_set
    GROUP BY ALL
)
WHERE old_decile IS DISTINCT FROM new_decile
