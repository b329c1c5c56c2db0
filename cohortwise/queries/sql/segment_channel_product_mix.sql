-- uses: postings
SELECT *, n_transactions / sum(n_transactions) OVER (PARTITION BY segment) AS share_of_segment
FROM (
    SELECT
        coalesce(segment, -1) AS segment,
        if(channel IN ('digital', 'branch', 'atm'), channel, 'other') AS channel,
        if(product_type IN ('checking', 'savings', 'credit_card', 'loan'), product_type, 'other') AS product_type,
        count(*) AS n_transactions,
        count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(amount), 0) AS total_amount
    FROM postings LEFT JOIN crm_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
