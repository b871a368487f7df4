SELECT status_date::DATE AS event_date, status_name,
    count(*) FILTER (abs(epoch_us(received_at) - epoch_us(status_date)) <= 86400000000) AS on_time,
    count(*) FILTER (received_at > status_date + INTERVAL 24 HOURS) AS late,
    count(*) FILTER (status_date > received_at + INTERVAL 24 HOURS) AS future
FROM {{feed_statuses}}
GROUP BY ALL
