WITH names AS (
    SELECT unnest([
        'customer_id', 'transaction_date', 'amount', 'channel', 'product_type', 'balance', 'age', 'tenure_months'
    ]) AS column_name
),
cells (customer, column_name, is_null, is_unexpected) AS (
    SELECT customer_id, 'customer_id', customer_id IS NULL, false FROM bank_transactions
    UNION ALL SELECT customer_id, 'transaction_date', transaction_date IS NULL, false FROM bank_transactions
    UNION ALL SELECT customer_id, 'amount', amount IS NULL, NOT isfinite(amount) FROM bank_transactions
    UNION ALL SELECT customer_id, 'channel', channel IS NULL, channel NOT IN ('digital', 'branch', 'atm')
        FROM bank_transactions
    UNION ALL SELECT customer_id, 'product_type', product_type IS NULL,
        product_type NOT IN ('checking', 'savings', 'credit_card', 'loan') FROM bank_transactions
    UNION ALL SELECT customer_id, 'balance', balance IS NULL, NOT isfinite(balance) FROM bank_transactions
    UNION ALL SELECT customer_id, 'age', age IS NULL, false FROM bank_transactions
    UNION ALL SELECT customer_id, 'tenure_months', tenure_months IS NULL, false FROM bank_transactions
)
SELECT
    column_name,
    count(is_null) AS n_rows,
    (SELECT count(*) - count(DISTINCT txn_id) FROM bank_transactions) AS n_repeats,
    count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (is_unexpected) AS n_unexpected,
    count(DISTINCT customer) FILTER (is_null OR is_unexpected) AS n_customers
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
