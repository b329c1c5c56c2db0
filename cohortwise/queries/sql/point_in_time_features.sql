-- uses: postings
WITH contacts AS (
    SELECT customer_id, sent_at, max(responded) FILTER (responded IN (0, 1)) AS responded
    FROM campaign_responses
    GROUP BY ALL
)
SELECT
    customer_id,
    sent_at,
    date_diff('microsecond', max(transaction_date), sent_at) // 86400000000 AS recency,
    count(transaction_date) AS frequency,
    coalesce(sum(amount), 0) AS monetary,
    avg(amount) AS avg_txn_amount,
    coalesce(stddev_samp(amount), 0) AS std_txn_amount,
    count(*) FILTER (channel = 'digital') / count(*) AS digital_ratio,
    count(DISTINCT product_type) AS unique_products,
    avg(balance) AS avg_balance,
    arg_min(age, txn_id) AS age,
    arg_min(tenure_months, txn_id) AS tenure_months,
    responded
FROM contacts JOIN postings USING (customer_id)
WHERE transaction_date < sent_at AND transaction_date >= sent_at - INTERVAL 365 DAYS AND loaded_at <= sent_at
GROUP BY customer_id, sent_at, responded
