WITH staged AS (SELECT transaction_id, store_id, raw_amount, currency, batch_id FROM {{stg_sales}})
SELECT 'not_null' AS test, 'transaction_id' AS column_name, * FROM staged WHERE transaction_id IS NULL
UNION ALL SELECT 'not_null', 'store_id', * FROM staged WHERE store_id IS NULL
UNION ALL SELECT 'not_null', 'raw_amount', * FROM staged WHERE raw_amount IS NULL
UNION ALL SELECT 'not_null', 'currency', * FROM staged WHERE currency IS NULL
UNION ALL SELECT 'accepted_values', 'currency', * FROM staged WHERE currency NOT IN ('CLP', 'PEN', 'ARS')
UNION ALL SELECT 'unique', 'transaction_id', * FROM staged
QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) > 1
