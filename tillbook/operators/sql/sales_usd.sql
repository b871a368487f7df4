SELECT transaction_id, store_id, currency, raw_amount, raw_amount / nullif(rate_to_usd, 0) AS amount_usd,
    created_at::DATE AS sale_date, conversion_time_hours, is_refunded
FROM {{int_sales_enriched}}
LEFT JOIN ref_exchange_rates USING (currency)
