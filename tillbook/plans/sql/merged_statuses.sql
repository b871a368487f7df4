WITH known AS (SELECT id AS transaction_id, status AS status_name, date AS status_date FROM {{stored_entries}})
SELECT * FROM known
UNION ALL
(SELECT transaction_id, status_name, status_date FROM {{feed_statuses}} EXCEPT SELECT * FROM known)
