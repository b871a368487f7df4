SELECT sale.record_id AS sale_record_id, notice.record_id AS status_record_id, sale.transaction_id, store_id,
    status_date AS completed_at, (epoch_us(notice.received_at) - epoch_us(sale.received_at)) / 1e6 AS wait_seconds
FROM (SELECT DISTINCT * FROM {{checked_sales_feed}} WHERE reason IS NULL) AS sale
LEFT JOIN (SELECT * FROM {{feed_statuses}} WHERE status_name = 'COMPLETED') AS notice
    ON notice.transaction_id = sale.transaction_id
    AND notice.received_at BETWEEN sale.received_at - INTERVAL 1 HOUR AND sale.received_at + INTERVAL 24 HOURS
