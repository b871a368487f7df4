WITH sales AS (SELECT id AS transaction_id, store AS store_id, raw_amount AS amount, currency FROM {{flat_sales}}),
statuses AS (SELECT id AS transaction_id, status AS status_name, date AS status_date FROM {{stored_entries}})
SELECT * FROM {{kpis_from_statuses}}
