WITH records AS (
    SELECT campaign_id, customer_id, max(responded) AS responded, max(list_score) AS score
    FROM campaign_responses
    WHERE customer_id IS NOT NULL AND isfinite(list_score) AND responded IN (0, 1)
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY campaign_id ORDER BY score)
            + (count(*) OVER (PARTITION BY campaign_id, score) - 1) / 2 AS mid_rank
    FROM records
)
SELECT
    campaign_id,
    offer,
    count(*) FILTER (responded = 1) AS n_responders,
    count(*) FILTER (responded = 0) AS n_others,
    (sum(mid_rank * responded) - n_responders * (n_responders + 1) / 2) / nullif(n_responders * n_others, 0) AS auc
FROM campaigns LEFT JOIN ranked USING (campaign_id)
GROUP BY campaign_id, offer
