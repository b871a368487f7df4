SELECT CASE grouping(currency, store, month) WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'currency'
        ELSE 'total' END AS level,
    currency, store, month, count(*) AS transactions, count(DISTINCT sale_date) AS active_days,
    fsum(usd) AS total_usd, favg(usd) AS ticket_usd, 100 * count(refunded_at) / nullif(count(*), 0) AS refund_rate
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM {{priced_sales}})
GROUP BY ROLLUP (currency, store, month)
HAVING count(*) > 0
