WITH spaced AS (
    SELECT *, lag(id) OVER alike AS previous_id,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
    FROM {{flat_sales}}
    WHERE created_at IS NOT NULL AND store <> ''
    WINDOW alike AS (PARTITION BY store, currency, raw_amount ORDER BY created_at, id)
)
SELECT id, store, currency, raw_amount, previous_id, gap_seconds,
    last_value(CASE WHEN (gap_seconds <= 120) IS NOT TRUE THEN id END IGNORE NULLS)
        OVER (PARTITION BY store, currency, raw_amount ORDER BY created_at, id) AS first_id
FROM spaced
QUALIFY gap_seconds <= 120
