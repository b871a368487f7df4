WITH statuses AS {{feed_statuses}},
transactions AS (
    SELECT transaction_id, min(received_at) FILTER (status_name = 'CREATED') AS opened_at,
        opened_at + INTERVAL 48 HOURS AS deadline,
        min(received_at) FILTER (status_name IN ('COMPLETED', 'REFUNDED')) AS resolved_at
    FROM statuses
    GROUP BY transaction_id
)
SELECT * FROM transactions
WHERE (resolved_at IS NULL OR resolved_at > deadline) AND deadline < (SELECT max(received_at) FROM statuses)
