-- The transactions, with null for numbers that are not finite.
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount, if(isfinite(balance), balance, NULL) AS balance)
FROM bank_transactions
