WITH spans AS (
    SELECT currency, completed_at,
        epoch_us(coalesce(completed_at, (SELECT max(date) FROM {{stored_entries}}))) - epoch_us(created_at) AS micros
    FROM {{flat_sales}}
), hourly AS (
    SELECT currency, hour, (sum(count(*)) OVER (PARTITION BY currency ORDER BY hour DESC))::BIGINT AS at_risk,
        count(completed_at) AS completions
    FROM (SELECT *, ceil(micros / 3.6e9)::BIGINT AS hour FROM spans WHERE micros >= 0)
    GROUP BY currency, hour
)
SELECT *, product(1 - completions / at_risk) OVER (PARTITION BY currency ORDER BY hour) AS still_open
FROM hourly
WHERE completions > 0
