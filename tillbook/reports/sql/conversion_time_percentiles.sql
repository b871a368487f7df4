SELECT store, count(*) AS conversions, quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS max_hours
FROM (SELECT store, (epoch_us(completed_at) - epoch_us(created_at)) / 3.6e9 AS hours FROM {{flat_sales}})
WHERE hours >= 0
GROUP BY store
