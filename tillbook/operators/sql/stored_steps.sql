-- Every distinct history entry with the one that follows it.
SELECT id, store, currency, status AS from_status, lead(status) OVER history AS to_status,
    (epoch_us(lead(date) OVER history) - epoch_us(date)) / 1e6 AS seconds
FROM (SELECT DISTINCT * FROM {{stored_entries}})
WINDOW history AS (PARTITION BY id ORDER BY date, stage)
