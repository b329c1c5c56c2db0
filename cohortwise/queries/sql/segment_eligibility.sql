-- uses: training_table
SELECT
    segment,
    count(*) AS n_customers,
    count(responded) AS n_labelled,
    count(*) FILTER (responded = 1) AS n_responders,
    CASE
        WHEN segment = -1 THEN 'noise'
        WHEN n_labelled < 100 THEN 'too_small'
        WHEN count(DISTINCT responded) = 1 THEN 'single_class'
        ELSE 'trained'
    END AS status,
    if(status = 'trained', n_labelled / (2 * n_responders), NULL) AS weight_positive,
    if(status = 'trained', n_labelled / (2 * (n_labelled - n_responders)), NULL) AS weight_negative
FROM training_table
GROUP BY segment
