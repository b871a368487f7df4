SELECT transaction_id, raw_amount, currency, raw_amount / nullif(rate_to_usd, 0) AS amount_usd
FROM {{stg_sales}}
LEFT JOIN ref_exchange_rates USING (currency)
WHERE (amount_usd > 0) IS NOT TRUE
