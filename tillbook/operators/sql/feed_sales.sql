SELECT * FROM {{checked_sales_feed}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
