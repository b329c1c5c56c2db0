-- Deal each segment out to five folds, class by class. A class then takes its folds in ascending order.
-- uses: training_table, segment_eligibility
WITH labelled AS (
    SELECT
        customer_id,
        segment,
        responded,
        min(customer_id) OVER (PARTITION BY segment, responded) AS first_of_class,
        row_number() OVER (PARTITION BY segment, responded ORDER BY customer_id) AS place
    FROM training_table JOIN segment_eligibility USING (segment)
    WHERE status = 'trained' AND responded IS NOT NULL
),
dealt AS (
    SELECT segment, responded, (row_number() OVER (PARTITION BY segment ORDER BY first_of_class) - 1) % 5 AS fold
    FROM labelled
)
SELECT customer_id, segment, responded, fold::INT AS fold
FROM labelled
JOIN (SELECT *, row_number() OVER (PARTITION BY segment, responded ORDER BY fold) AS place FROM dealt)
    USING (segment, responded, place)
