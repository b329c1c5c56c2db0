-- uses: segmented_customers
FROM segmented_customers
LEFT JOIN (
    SELECT customer_id, max(responded) AS responded FROM campaign_responses WHERE responded IN (0, 1) GROUP BY ALL
) USING (customer_id)
