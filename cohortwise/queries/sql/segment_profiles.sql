-- uses: segmented_customers
WITH means AS (
    SELECT
        segment,
        round_even(avg(COLUMNS(* EXCLUDE (customer_id, segment))) * 100, 0) / 100,
        count(*) AS n_customers
    FROM segmented_customers
    GROUP BY segment
)
SELECT
    *,
    CASE
        WHEN monetary > quantile_cont(monetary, 0.75) OVER () THEN 'High Value'
        WHEN frequency > quantile_cont(frequency, 0.75) OVER () THEN 'High Frequency'
        WHEN recency < quantile_cont(recency, 0.25) OVER () THEN 'Recently Active'
        ELSE 'At Risk / Dormant'
    END AS segment_name
FROM means
