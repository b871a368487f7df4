WITH sales AS {{filed_sales}}, statuses AS {{filed_statuses}}
SELECT * FROM {{kpis_from_statuses}}
