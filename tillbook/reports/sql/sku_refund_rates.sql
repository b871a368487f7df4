SELECT sku, count(DISTINCT transaction_id) AS sales, count(DISTINCT nullif(store_id, '')) AS stores,
    count(DISTINCT transaction_id) FILTER (status_name = 'COMPLETED') AS completed,
    count(DISTINCT transaction_id) FILTER (status_name = 'REFUNDED') AS refunded,
    round(10000 * refunded / sales) / 100 AS refund_rate
FROM {{feed_sales}}
LEFT JOIN {{feed_statuses}} USING (transaction_id)
GROUP BY sku
