-- uses: csv_lines
WITH accepted AS (SELECT *, max(transaction_date) OVER () AS as_of FROM csv_lines WHERE is_accepted)
SELECT
    customer_id,
    date_diff('microsecond', max(transaction_date), any_value(as_of)) // 86400000000 AS recency,
    count(transaction_date) AS frequency,
    coalesce(sum(amount), 0) AS monetary,
    avg(amount) AS avg_txn_amount,
    coalesce(stddev_samp(amount), 0) AS std_txn_amount,
    count(*) FILTER (channel = 'digital') / count(*) AS digital_ratio,
    count(DISTINCT product_type) AS unique_products,
    avg(balance) AS avg_balance,
    arg_min(age, (file_name, line_no)) AS age,
    arg_min(tenure_months, (file_name, line_no)) AS tenure_months
FROM accepted
WHERE customer_id IS NOT NULL
GROUP BY customer_id
