WITH lines AS (SELECT * FROM sales_csv_lines)
SELECT file_name, line_no, parsed,
    fields[1] AS transaction_id, fields[2] AS store_id, fields[3] AS sku, fields[4] AS amount, fields[5] AS currency
FROM {{csv_fields}}
