SELECT store, sale_date, count(*) AS sales FROM {{flat_sales}} WHERE sale_date IS NOT NULL GROUP BY ALL
