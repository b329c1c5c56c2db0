-- uses: customer_features
FROM customer_features
