-- uses: feature_values
WITH centroids AS (
    SELECT segment, feature, avg(z) AS centre FROM feature_values WHERE segment != -1 GROUP BY ALL
),
offsets AS (
    SELECT segment, customer_id, sqrt(sum(pow(z - centre, 2))) AS distance
    FROM feature_values JOIN centroids USING (segment, feature)
    GROUP BY ALL
),
shapes AS (
    FROM (SELECT segment, count(*) AS n_customers, avg(distance) AS scatter FROM offsets GROUP BY ALL)
    JOIN (SELECT segment, list(centre ORDER BY feature) AS centroid FROM centroids GROUP BY ALL) USING (segment)
),
worst AS (
    SELECT
        own.segment,
        own.n_customers,
        own.scatter,
        other.segment AS worst_segment,
        (own.scatter + other.scatter) / coalesce(nullif(list_distance(own.centroid, other.centroid), 0), 'inf')
            AS worst_ratio
    FROM shapes AS own LEFT JOIN shapes AS other ON own.segment != other.segment
    QUALIFY row_number() OVER (PARTITION BY own.segment ORDER BY worst_ratio DESC, worst_segment) = 1
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM worst
