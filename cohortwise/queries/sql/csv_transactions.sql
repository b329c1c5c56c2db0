-- uses: csv_lines
SELECT * EXCLUDE (line_no, missing_columns, is_counted, is_accepted) FROM csv_lines WHERE is_accepted
