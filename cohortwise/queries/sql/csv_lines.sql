-- Every line of the CSV files with its typed values, and whether it gives a transaction.
WITH split AS (
    SELECT
        *,
        if(
            regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*'),
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ],
            []
        ) AS fields,
        ['customer_id', 'transaction_date', 'amount', 'channel', 'product_type', 'balance', 'age', 'tenure_months']
            AS required
    FROM csv_export_lines
),
headed AS (
    SELECT *, first(fields) OVER file AS header, row_number() OVER file > 1 AND line_text != '' AS is_counted
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
),
picked AS (
    SELECT
        *,
        coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), '')
            AS missing_columns,
        [
            if(value IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, value)
            FOR value IN [fields[list_position(header, name)] FOR name IN required]
        ] AS raw
    FROM headed
),
typed AS (
    SELECT
        *,
        [try_cast(regexp_extract(value, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) FOR value IN raw] AS integers,
        [try_cast(regexp_extract(value, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) FOR value IN raw] AS decimals,
        try_strptime(
            regexp_extract(raw[2], '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?$'),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']
        ) AS moment
    FROM picked
)
SELECT
    file_name,
    integers[1] AS customer_id,
    moment AS transaction_date,
    decimals[3] AS amount,
    raw[4] AS channel,
    raw[5] AS product_type,
    decimals[6] AS balance,
    integers[7] AS age,
    integers[8] AS tenure_months,
    line_no,
    missing_columns,
    is_counted,
    is_counted AND missing_columns = '' AND len(fields) BETWEEN 1 AND len(header)
        AND list_count(raw) = list_count([customer_id, age, tenure_months]) + list_count([amount, balance])
            + list_count([channel, product_type]) + list_count([moment])
        AS is_accepted
FROM typed
