WITH spans AS (
    SELECT *, least(completed_at::DATE, refunded_at::DATE, max(sale_date) OVER () + 1) AS open_until
    FROM {{priced_sales}}
)
SELECT store, backlog_date, count(*) AS open_sales, round(fsum(usd)::DECIMAL(38, 8), 2)::DOUBLE AS open_usd
FROM (
    SELECT store, usd, unnest(range(sale_date, open_until, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM spans
    WHERE sale_date < open_until
)
GROUP BY store, backlog_date
