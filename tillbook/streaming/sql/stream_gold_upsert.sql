WITH sales AS {{feed_sales}}, statuses AS {{feed_statuses}}
SELECT * FROM {{kpis_from_statuses}}
