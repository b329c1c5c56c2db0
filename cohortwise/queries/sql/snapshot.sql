-- The latest transaction date, rows without a customer included.
SELECT max(transaction_date) AS as_of FROM bank_transactions
