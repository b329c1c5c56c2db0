-- uses: yearly_features
WITH names AS (
    SELECT unnest([
        'recency', 'frequency', 'monetary', 'avg_txn_amount', 'std_txn_amount',
        'digital_ratio', 'unique_products', 'avg_balance', 'age', 'tenure_months'
    ]) AS feature
),
measured AS (
    UNPIVOT (SELECT years_back, COLUMNS(* EXCLUDE (years_back, customer_id))::DOUBLE FROM yearly_features)
    ON COLUMNS(* EXCLUDE (years_back)) INTO NAME feature VALUE value
),
shares AS (
    SELECT
        *,
        sum(years_back) OVER so_far / nullif(sum(years_back) OVER everyone, 0) AS earlier,
        sum(1 - years_back) OVER so_far / nullif(sum(1 - years_back) OVER everyone, 0) AS later
    FROM measured
    WINDOW everyone AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(value, 8))
)
SELECT
    feature,
    count(*) FILTER (years_back = 1) AS n_earlier,
    count(*) FILTER (years_back = 0) AS n_later,
    avg(value) FILTER (years_back = 1) AS mean_earlier,
    avg(value) FILTER (years_back = 0) AS mean_later,
    max(abs(earlier - later)) AS ks_distance
FROM names LEFT JOIN shares USING (feature)
GROUP BY feature
