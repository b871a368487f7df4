WITH sales AS MATERIALIZED (
    SELECT * FROM (
        SELECT transaction_id, 1 AS load_no, store_id, sku, currency, amount FROM {{feed_sales}}
        UNION ALL SELECT transaction_id, 2, store_id, sku, currency, amount FROM {{filed_sales}}
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY transaction_id)
), stores AS (
    SELECT store_id, row_number() OVER (ORDER BY min(load_no), store_id) AS store_key FROM sales GROUP BY store_id
), products AS (
    SELECT sku, row_number() OVER (ORDER BY min(load_no), sku) AS product_key FROM sales GROUP BY sku
), created AS (
    SELECT transaction_id, min(status_date)::DATE AS sale_date FROM (
        SELECT transaction_id, status_name, status_date FROM {{feed_statuses}}
        UNION ALL SELECT transaction_id, status_name, status_date FROM {{filed_statuses}}
    )
    WHERE status_name = 'CREATED' GROUP BY transaction_id
)
SELECT transaction_id, load_no, store_key, store_id, product_key, sku, sale_date, currency,
    amount / nullif(rate_to_usd, 0) AS amount_usd
FROM sales JOIN stores USING (store_id) JOIN products USING (sku)
LEFT JOIN created USING (transaction_id) LEFT JOIN ref_exchange_rates USING (currency)
