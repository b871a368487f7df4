WITH versions AS (
    SELECT currency, valid_from, arg_max(rate_to_usd, revision_id) AS dated_rate
    FROM exchange_rate_history
    WHERE rate_to_usd > 0 AND valid_from IS NOT NULL
    GROUP BY ALL
)
SELECT id, sale.currency, sale_date, max(valid_from) AS rate_date,
    raw_amount / arg_max(dated_rate, valid_from) AS usd_dated, raw_amount / fixed.rate_to_usd AS usd_fixed
FROM {{flat_sales}} AS sale
LEFT JOIN versions ON versions.currency = sale.currency AND valid_from <= sale_date
LEFT JOIN ref_exchange_rates AS fixed ON fixed.currency = sale.currency AND fixed.rate_to_usd > 0
GROUP BY id, sale.currency, sale_date, raw_amount, fixed.rate_to_usd
