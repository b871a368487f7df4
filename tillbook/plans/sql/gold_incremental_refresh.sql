WITH sales AS {{merged_sales}}, statuses AS {{merged_statuses}}
SELECT * FROM {{kpis_from_statuses}}
