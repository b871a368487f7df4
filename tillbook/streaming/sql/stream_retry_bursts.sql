WITH retries AS (
    SELECT transaction_id, received_at,
        received_at > lag(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at) + INTERVAL 30 MINUTES
            AS after_gap
    FROM {{feed_statuses}}
    WHERE status_name = 'PENDING'
)
SELECT transaction_id, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS records
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY transaction_id ORDER BY received_at) AS burst FROM retries
)
GROUP BY transaction_id, burst
HAVING count(*) >= 5
