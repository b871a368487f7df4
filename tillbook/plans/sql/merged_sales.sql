SELECT transaction_id, store_id, amount, currency
FROM (
    SELECT transaction_id, store_id, amount, currency, 1 AS age FROM {{feed_sales}}
    UNION ALL
    SELECT id, store, financials.raw_amount, financials.currency, 2 FROM silver_sales
)
QUALIFY age = min(age) OVER (PARTITION BY transaction_id)
