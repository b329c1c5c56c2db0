-- uses: score_with_saved_models, training_table
SELECT
    *,
    response_rate / nullif(sum(n_responders) OVER () / nullif(sum(n_labelled) OVER (), 0), 0) AS lift,
    sum(n_responders) OVER (ORDER BY decile DESC) / nullif(sum(n_responders) OVER (), 0) AS cumulative_capture
FROM (
    SELECT
        decile,
        count(*) AS n_customers,
        avg(propensity_score) AS mean_score,
        count(responded) AS n_labelled,
        count(*) FILTER (responded = 1) AS n_responders,
        avg(responded) AS response_rate
    FROM score_with_saved_models JOIN training_table USING (customer_id)
    GROUP BY decile
)
