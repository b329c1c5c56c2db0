-- uses: postings
WITH runs AS (
    SELECT unnest(generate_series(latest - INTERVAL 12 WEEKS, latest, INTERVAL 1 WEEK)) AS run_time
    FROM (SELECT date_trunc('week', max(loaded_at) - INTERVAL 6 HOURS) + INTERVAL 6 HOURS AS latest FROM postings)
),
seen AS (
    SELECT *, max(transaction_date) OVER (PARTITION BY run_time) AS as_of
    FROM runs JOIN postings ON loaded_at <= run_time
)
SELECT
    run_time::DATE AS run_date,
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
FROM seen
WHERE customer_id IS NOT NULL AND transaction_date > as_of - INTERVAL 12 MONTHS
GROUP BY run_time, customer_id
