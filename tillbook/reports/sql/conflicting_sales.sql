SELECT transaction_id, count(*) AS copies, count(DISTINCT (store_id, sku, currency, amount)) AS versions,
    first(file_name ORDER BY file_name, line_no) AS kept_file,
    first(line_no ORDER BY file_name, line_no) AS kept_line_no,
    first(store_id ORDER BY file_name, line_no) AS kept_store_id,
    first(amount ORDER BY file_name, line_no) AS kept_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM {{validate_sales}}
WHERE reason IS NULL
GROUP BY transaction_id
HAVING count(*) > 1
