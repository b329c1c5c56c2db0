-- The features of the last twelve months (0 years back) and of the twelve before (1 year back).
-- uses: postings, snapshot
SELECT
    years_back,
    customer_id,
    date_diff('microsecond', max(transaction_date), any_value(as_of)) // 86400000000 AS recency,
    count(transaction_date) AS frequency,
    coalesce(sum(amount), 0) AS monetary,
    avg(amount) AS avg_txn_amount,
    coalesce(stddev_samp(amount), 0) AS std_txn_amount,
    count(*) FILTER (channel = 'digital') / count(*) AS digital_ratio,
    count(DISTINCT product_type) AS unique_products,
    avg(balance) AS avg_balance,
    arg_min(age, txn_id) AS age,
    arg_min(tenure_months, txn_id) AS tenure_months
FROM (SELECT years_back, (FROM snapshot) - to_years(years_back) AS as_of FROM (VALUES (0), (1)) AS years(years_back))
JOIN postings ON transaction_date > as_of - INTERVAL 12 MONTHS AND transaction_date <= as_of
WHERE customer_id IS NOT NULL
GROUP BY years_back, customer_id
