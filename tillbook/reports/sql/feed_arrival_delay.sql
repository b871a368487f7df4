WITH delays AS (
    SELECT received_at::DATE AS received_date, status_name,
        (epoch_us(received_at) - epoch_us(status_date)) / 1e6 AS delay
    FROM {{feed_statuses}}
)
SELECT received_date, status_name, count(*) AS records, count(*) FILTER (delay < 0) AS negative,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds
FROM delays
GROUP BY received_date, status_name
