-- uses: postings
SELECT
    campaign_id,
    customer_id,
    sent_at,
    count(*) AS n_transactions,
    min(transaction_date) AS first_use_at,
    coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT campaign_id, customer_id, sent_at FROM campaign_responses)
JOIN campaigns USING (campaign_id)
JOIN (SELECT DISTINCT * FROM postings) USING (customer_id)
WHERE product_type = offer AND transaction_date > sent_at AND transaction_date <= sent_at + INTERVAL 30 DAYS
GROUP BY ALL
