SELECT
    *,
    greatest(1, ceil(10 * (rank() OVER (ORDER BY list_score) - 1) / nullif(count(*) OVER () - 1, 0)))::INT AS decile
FROM (SELECT DISTINCT response_id, list_score FROM campaign_responses WHERE isfinite(list_score))
