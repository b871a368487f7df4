SELECT id, store, financials.currency, financials.raw_amount, len(status_history)::INT AS entries,
    created_at, completed_at, refunded_at, created_at::DATE AS sale_date
FROM silver_sales
LEFT JOIN (
    SELECT id,
        min(date) FILTER (status = 'CREATED') AS created_at,
        min(date) FILTER (status = 'COMPLETED') AS completed_at,
        min(date) FILTER (status = 'REFUNDED') AS refunded_at
    FROM {{stored_entries}}
    GROUP BY id
) USING (id)
