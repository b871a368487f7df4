WITH sales AS (
    SELECT transaction_id, coalesce(store_id, '') AS store, raw_amount, currency FROM {{stg_sales}}
    WHERE NOT regexp_full_match(transaction_id, '[\s\v\x85\pZ]*') AND currency IN ('CLP', 'PEN', 'ARS')
        AND raw_amount > 0 AND transaction_id NOT IN (SELECT id FROM silver_sales)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY processed_at DESC NULLS LAST, raw_amount DESC, currency DESC, store DESC
    ) = 1
), entries AS (
    SELECT DISTINCT transaction_id, status, status_date,
        list_position(['CREATED', 'PENDING', 'COMPLETED', 'REFUNDED'], status) AS stage
    FROM {{repair_status_history}}
    WHERE status_date IS NOT NULL AND stage > 0
)
SELECT transaction_id AS id, 'landing' AS origin, store, raw_amount, currency,
    coalesce(string_agg(status, ',' ORDER BY status_date, stage), '') AS statuses,
    min(status_date) AS first_date, max(status_date) AS last_date
FROM sales LEFT JOIN entries USING (transaction_id)
GROUP BY ALL
UNION ALL
SELECT id, 'silver', store, financials.raw_amount, financials.currency,
    coalesce(array_to_string([entry.status FOR entry IN status_history], ','), ''),
    list_min([entry.date FOR entry IN status_history]), list_max([entry.date FOR entry IN status_history])
FROM silver_sales
