-- uses: feature_values
SELECT
    customer_id,
    any_value(z) FILTER (feature = 'recency') AS z_recency,
    any_value(z) FILTER (feature = 'frequency') AS z_frequency,
    any_value(z) FILTER (feature = 'monetary') AS z_monetary,
    any_value(z) FILTER (feature = 'avg_txn_amount') AS z_avg_txn_amount,
    any_value(z) FILTER (feature = 'std_txn_amount') AS z_std_txn_amount,
    any_value(z) FILTER (feature = 'digital_ratio') AS z_digital_ratio,
    any_value(z) FILTER (feature = 'unique_products') AS z_unique_products,
    any_value(z) FILTER (feature = 'avg_balance') AS z_avg_balance,
    any_value(z) FILTER (feature = 'age') AS z_age,
    any_value(z) FILTER (feature = 'tenure_months') AS z_tenure_months
FROM feature_values
GROUP BY customer_id
