WITH starts AS (
    SELECT * FROM (SELECT DISTINCT transaction_id, status_name, status_date, stage FROM {{feed_statuses}})
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY transaction_id ORDER BY status_date, stage)
)
SELECT transaction_id, row_number() OVER history AS version, status_name, status_date AS valid_from,
    lead(status_date) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY transaction_id ORDER BY status_date, stage)
