WITH answers AS (
    SELECT *, avg(responded) OVER (PARTITION BY campaign_id) AS campaign_rate
    FROM (
        SELECT campaign_id, customer_id, max(responded) AS responded
        FROM campaign_responses
        WHERE customer_id IS NOT NULL AND responded IN (0, 1)
        GROUP BY ALL
    )
)
SELECT
    campaign_id,
    coalesce(segment, -1) AS segment,
    campaign_name,
    offer,
    count(*) AS n_contacted,
    count(*) FILTER (responded = 1) AS n_responders,
    avg(responded) AS response_rate,
    avg(responded) / nullif(any_value(campaign_rate), 0) AS lift
FROM answers JOIN campaigns USING (campaign_id) LEFT JOIN crm_customers USING (customer_id)
GROUP BY ALL
