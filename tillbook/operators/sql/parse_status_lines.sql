WITH lines AS (SELECT * FROM status_csv_lines)
SELECT file_name, line_no, parsed, fields[1] AS transaction_id, fields[2] AS status_name, fields[3] AS status_date
FROM {{csv_fields}}
