SELECT *,
    sum(day_usd) OVER (PARTITION BY store ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING) AS usd_7d,
    sum(day_usd) OVER (PARTITION BY store, date_trunc('month', sale_date) ORDER BY sale_date) AS month_to_date_usd
FROM (SELECT store, sale_date, count(*) AS transactions, fsum(usd) AS day_usd FROM {{priced_sales}} GROUP BY ALL)
