WITH creations AS (
    SELECT id, count(DISTINCT date) AS dates FROM {{stored_entries}} WHERE status = 'CREATED' GROUP BY id
)
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN entries = 0 THEN 'no_history' END,
        CASE WHEN entries > 0 AND created_at IS NULL THEN 'no_created' END,
        CASE WHEN dates > 1 THEN 'created_twice' END,
        CASE WHEN completed_at < created_at THEN 'completed_before_created' END,
        CASE WHEN refunded_at < completed_at THEN 'refunded_before_completed' END,
        CASE WHEN refunded_at IS NOT NULL AND completed_at IS NULL THEN 'refunded_without_completed' END
    ]) AS violation, store, entries
    FROM {{flat_sales}}
    LEFT JOIN creations USING (id)
)
WHERE violation IS NOT NULL
