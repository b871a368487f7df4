SELECT DISTINCT transaction_id, status_name, status_date FROM {{feed_statuses}}
