SELECT store_id, currency, count(transaction_id) AS total_transactions,
    sum(raw_amount::VARCHAR::DECIMAL(38, 12))::DOUBLE AS total_revenue
FROM {{stg_sales}}
GROUP BY store_id, currency
ORDER BY total_revenue DESC NULLS FIRST
