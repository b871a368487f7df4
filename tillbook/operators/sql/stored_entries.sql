SELECT id, store, currency, entry.status, entry.date,
    list_position(['CREATED', 'PENDING', 'COMPLETED', 'REFUNDED'], entry.status) AS stage
FROM (SELECT id, store, financials.currency, unnest(status_history) AS entry FROM silver_sales)
