SELECT * FROM {{validate_sales}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
