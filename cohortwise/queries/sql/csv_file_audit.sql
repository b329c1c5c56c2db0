-- uses: csv_lines
SELECT
    file_name,
    missing_columns,
    count(*) FILTER (is_counted) AS n_lines,
    count(*) FILTER (is_accepted) AS n_accepted,
    n_lines - n_accepted AS n_rejected,
    min(transaction_date) FILTER (is_accepted) AS first_date,
    max(transaction_date) FILTER (is_accepted) AS last_date
FROM csv_lines
GROUP BY file_name, missing_columns
