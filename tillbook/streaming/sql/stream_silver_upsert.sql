SELECT transaction_id AS id, store_id AS store, amount AS raw_amount, currency, count(status_name)::INT AS entries,
    min(status_date) AS first_date, max(status_date) AS last_date,
    coalesce(string_agg(status_name, ',' ORDER BY status_date, stage), '') AS statuses
FROM {{filed_sales}}
LEFT JOIN {{filed_statuses}} USING (transaction_id)
GROUP BY ALL
