-- uses: training_table
WITH variables AS (
    SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS position
    FROM (SELECT [
        'recency', 'frequency', 'monetary', 'avg_txn_amount', 'std_txn_amount', 'digital_ratio', 'unique_products',
        'avg_balance', 'age', 'tenure_months', 'responded'
    ] AS names)
), pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.position AS i, b.position AS j
    FROM variables AS a JOIN variables AS b ON a.position < b.position
), listed AS (
    SELECT segment, [
        recency, frequency, monetary, avg_txn_amount, std_txn_amount, digital_ratio, unique_products,
        avg_balance, age, tenure_months, responded
    ]::DOUBLE[] AS numbers
    FROM training_table
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY segment, i, j ORDER BY x) + count(*) OVER (PARTITION BY segment, i, j, x) / 2 AS rank_x,
        rank() OVER (PARTITION BY segment, i, j ORDER BY y) + count(*) OVER (PARTITION BY segment, i, j, y) / 2 AS rank_y
    FROM (SELECT segment, i, j, round(numbers[i], 8) AS x, round(numbers[j], 8) AS y FROM listed, pairs)
    WHERE y IS NOT NULL
), measured AS (
    SELECT
        segment, i, j,
        count(*) AS n_customers,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
        if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
    FROM ranked
    GROUP BY segment, i, j
)
SELECT segment, variable_a, variable_b, coalesce(n_customers, 0) AS n_customers, pearson, spearman
FROM (SELECT DISTINCT segment FROM listed) CROSS JOIN pairs LEFT JOIN measured USING (segment, i, j)
