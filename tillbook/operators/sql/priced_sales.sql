SELECT *, raw_amount / rate_to_usd AS usd
FROM {{flat_sales}}
JOIN ref_exchange_rates USING (currency)
WHERE sale_date IS NOT NULL AND raw_amount > 0 AND rate_to_usd > 0
