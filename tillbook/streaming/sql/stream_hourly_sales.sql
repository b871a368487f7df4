SELECT date_trunc('hour', received_at) AS hour_start, store_id, currency, count(*) AS records,
    fsum(amount) AS total_amount, fsum(amount) / any_value(rate_to_usd) AS total_usd
FROM (SELECT DISTINCT * FROM {{checked_sales_feed}} WHERE reason IS NULL)
LEFT JOIN (SELECT * FROM ref_exchange_rates WHERE rate_to_usd > 0) USING (currency)
GROUP BY ALL
