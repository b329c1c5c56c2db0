-- uses: feature_values
WITH centres AS (
    FROM (SELECT (row_number() OVER (ORDER BY centre_id) - 1)::INT AS cluster, * EXCLUDE (centre_id) FROM start_centres)
        UNPIVOT (centre FOR feature IN (COLUMNS(* EXCLUDE (cluster))))
),
distances AS (
    SELECT customer_id, cluster, sqrt(sum(pow(z - (centre - mean) / scale, 2))) AS distance
    FROM feature_values JOIN centres USING (feature)
    GROUP BY ALL
)
SELECT *, lead(cluster) OVER nearest AS next_cluster, lead(distance) OVER nearest AS next_distance
FROM distances
WINDOW nearest AS (PARTITION BY customer_id ORDER BY distance, cluster)
QUALIFY row_number() OVER nearest = 1
