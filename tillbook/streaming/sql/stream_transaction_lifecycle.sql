SELECT * EXCLUDE (is_refunded), {{conversion_hours}} AS conversion_time_hours, is_refunded
FROM (
    SELECT transaction_id, last(status_name ORDER BY status_date, stage) AS current_status,
        max(status_date) AS current_since,
        min(status_date) FILTER (status_name = 'CREATED') AS created_at,
        min(status_date) FILTER (status_name = 'COMPLETED') AS completed_at,
        bool_or(status_name = 'REFUNDED') AS is_refunded
    FROM {{feed_statuses}}
    GROUP BY transaction_id
)
