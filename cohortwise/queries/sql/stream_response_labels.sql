SELECT
    customer_id,
    count(DISTINCT response_id) AS n_entries,
    max(responded) FILTER (responded IN (0, 1)) AS responded,
    min(recorded_at) FILTER (responded = 1) AS first_response_at,
    max(sent_at) AS last_sent_at
FROM campaign_responses
WHERE customer_id IS NOT NULL
GROUP BY customer_id
