WITH entries AS {{stored_entries}},
reached AS (
    SELECT sale.id, sale.store, sale.currency, created_at,
        min(date) FILTER (status = 'PENDING') AS pending_at,
        min(date) FILTER (status = 'COMPLETED') AS first_completed,
        max(date) FILTER (status = 'REFUNDED') AS last_refunded
    FROM {{flat_sales}} AS sale
    LEFT JOIN entries ON entries.id = sale.id AND date >= created_at
    GROUP BY ALL
)
SELECT store, currency, count(*) AS sales, count(created_at) AS created, count(pending_at) AS pending,
    count(first_completed) AS completed, count(*) FILTER (last_refunded >= first_completed) AS refunded,
    100 * completed / nullif(created, 0) AS completion_rate
FROM reached
GROUP BY store, currency
