-- Every delivered line, first lines included, with its reject reason.
SELECT 'sales' AS source, delivered.*, reason, 'transaction_id,store_id,sku,amount,currency' AS header
FROM sales_csv_lines AS delivered LEFT JOIN {{validate_sales}} USING (file_name, line_no)
UNION ALL
SELECT 'logs', delivered.*, reason, 'transaction_id,status_name,status_date'
FROM status_csv_lines AS delivered LEFT JOIN {{validate_statuses}} USING (file_name, line_no)
