-- uses: postings
SELECT
    date_trunc('week', transaction_date)::DATE AS week_start,
    coalesce(segment, -1) AS segment,
    count(*) AS n_transactions,
    coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (channel = 'digital') / count(*) AS digital_ratio
FROM (SELECT DISTINCT * FROM postings) LEFT JOIN crm_customers USING (customer_id)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
