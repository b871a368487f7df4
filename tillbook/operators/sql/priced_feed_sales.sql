SELECT *, amount / rate_to_usd AS usd
FROM {{feed_sales}}
JOIN ref_exchange_rates USING (currency)
WHERE rate_to_usd > 0
