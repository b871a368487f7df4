WITH merged AS (
    SELECT transaction_id AS id, store_id, amount, currency,
        count(status_name)::INT AS entries, max(status_date) AS last_date
    FROM {{merged_sales}}
    LEFT JOIN {{merged_statuses}} USING (transaction_id)
    GROUP BY ALL
)
SELECT id,
    CASE
        WHEN earlier.store IS NULL THEN 'inserted'
        WHEN store_id <> earlier.store OR amount <> financials.raw_amount OR currency <> financials.currency
            OR entries <> len(status_history) THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    store_id AS store, amount AS raw_amount, currency, entries, last_date,
    CASE WHEN change = 'unchanged' THEN metadata.batch_id ELSE '20260202000000' END AS batch_id
FROM merged
LEFT JOIN silver_sales AS earlier USING (id)
