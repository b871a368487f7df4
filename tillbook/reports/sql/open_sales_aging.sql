WITH seen AS (
    SELECT id, last(status ORDER BY date, stage) AS status, min(date) AS opened_at
    FROM {{stored_entries}}
    WHERE date < TIMESTAMP '2025-12-01'
    GROUP BY id
)
SELECT id, store, financials.currency, financials.raw_amount, status, opened_at,
    ((epoch_us(TIMESTAMP '2025-12-01') - epoch_us(opened_at)) // 86400000000)::INT AS age_days,
    CASE WHEN age_days > 30 THEN '31+' WHEN age_days > 7 THEN '8-30' WHEN age_days > 1 THEN '2-7' ELSE '0-1' END
        AS age_band
FROM silver_sales
JOIN seen USING (id)
WHERE status IN ('CREATED', 'PENDING')
