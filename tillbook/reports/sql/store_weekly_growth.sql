WITH weekly AS (
    SELECT store, date_trunc('week', sale_date)::DATE AS week_start, fsum(usd) AS week_usd
    FROM {{priced_sales}}
    GROUP BY ALL
)
SELECT weekly.*, coalesce(previous.week_usd, 0) AS previous_usd, weekly.week_usd / previous.week_usd AS growth_ratio,
    weekly.week_usd / sum(weekly.week_usd) OVER (PARTITION BY weekly.week_start) AS chain_share
FROM weekly
LEFT JOIN weekly AS previous ON previous.store = weekly.store AND previous.week_start = weekly.week_start - 7
