-- One row per complete customer and feature, with the value and its z-score.
-- uses: segmented_customers
SELECT *, (value - mean) / scale AS z
FROM (
    SELECT
        *,
        avg(value) OVER (PARTITION BY feature) AS mean,
        coalesce(nullif(stddev_pop(value) OVER (PARTITION BY feature), 0), 1) AS scale
    FROM (SELECT customer_id, segment, COLUMNS(* EXCLUDE (customer_id, segment))::DOUBLE FROM segmented_customers)
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, segment))))
)
