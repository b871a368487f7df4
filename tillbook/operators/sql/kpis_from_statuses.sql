-- The gold KPIs of `sales`, one per transaction, and their flat `statuses`.
WITH facts AS (
    SELECT transaction_id, store_id, currency, amount,
        min(status_date) FILTER (status_name = 'CREATED') AS created_at,
        min(status_date) FILTER (status_name = 'COMPLETED') AS completed_at,
        bool_or(status_name = 'REFUNDED') AS is_refunded
    FROM sales
    LEFT JOIN statuses USING (transaction_id)
    GROUP BY transaction_id, store_id, currency, amount
), converted_sales AS (
    SELECT *, created_at::DATE AS sale_date, amount / nullif(rate_to_usd, 0) AS amount_usd,
        {{conversion_hours}} AS conversion_time_hours
    FROM facts
    LEFT JOIN ref_exchange_rates USING (currency)
)
SELECT * FROM {{sales_kpis}}
