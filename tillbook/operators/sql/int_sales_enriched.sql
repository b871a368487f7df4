WITH facts AS (
    SELECT transaction_id,
        min(status_date) FILTER (status = 'CREATED') AS created_at,
        min(status_date) FILTER (status = 'COMPLETED') AS completed_at,
        bool_or(status = 'REFUNDED') AS refunded
    FROM {{repair_status_history}}
    GROUP BY transaction_id
)
SELECT staged.* EXCLUDE (status_history), created_at, completed_at,
    {{conversion_hours}} AS conversion_time_hours,
    coalesce(refunded, false) AS is_refunded
FROM {{stg_sales}} AS staged
LEFT JOIN facts USING (transaction_id)
