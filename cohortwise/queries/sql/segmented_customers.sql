-- The customers who have all features, with their segment.
-- uses: customer_features
SELECT complete.*, coalesce(segment, -1) AS segment
FROM (FROM customer_features WHERE COLUMNS(*) IS NOT NULL) AS complete
LEFT JOIN crm_customers USING (customer_id)
