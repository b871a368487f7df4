WITH arrivals AS (
    SELECT 'sales' AS source, received_at, reason FROM {{checked_sales_feed}}
    UNION ALL
    SELECT 'logs', received_at, reason FROM {{checked_status_feed}}
)
SELECT source, period_start, count(*) AS records, count(reason) AS rejected, rejected / records AS reject_share,
    records >= 20 AND rejected * 10 > records AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM arrivals
)
GROUP BY source, period_start
