-- uses: customer_features
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell
FROM (
    SELECT
        customer_id,
        greatest(1, ceil(5 * (rank() OVER (ORDER BY recency DESC) - 1) / nullif(count(*) OVER () - 1, 0)))::INT
            AS r_score,
        greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency) - 1) / nullif(count(*) OVER () - 1, 0)))::INT
            AS f_score,
        greatest(1, ceil(5 * (rank() OVER (ORDER BY spend) - 1) / nullif(count(*) OVER () - 1, 0)))::INT
            AS m_score
    FROM (SELECT *, round(monetary, 2) AS spend FROM customer_features WHERE recency IS NOT NULL)
)
