WITH converted_sales AS {{sales_usd}}
SELECT * FROM {{sales_kpis}}
ORDER BY sale_date DESC NULLS FIRST, total_sales_usd DESC NULLS FIRST
