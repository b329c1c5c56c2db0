-- uses: csv_transactions
SELECT
    file_name,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(amount), 0) AS total_amount,
    max(transaction_date) AS last_date
FROM csv_transactions
GROUP BY file_name
