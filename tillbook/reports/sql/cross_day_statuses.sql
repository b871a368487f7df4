WITH sold AS (
    SELECT transaction_id, min(drop_date) AS sold_on
    FROM {{validate_sales}} JOIN sales_csv_lines USING (file_name, line_no)
    GROUP BY transaction_id
)
SELECT drop_date, count(*) AS statuses, count(*) FILTER (sold_on = drop_date) AS same_day_sale,
    count(*) FILTER (sold_on < drop_date) AS earlier_sale, count(*) FILTER (sold_on > drop_date) AS later_sale,
    count(*) FILTER (sold_on IS NULL) AS no_sale
FROM {{filed_statuses}}
JOIN status_csv_lines USING (file_name, line_no)
LEFT JOIN sold USING (transaction_id)
GROUP BY drop_date
