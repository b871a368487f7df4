WITH sent_sales AS {{parse_sales_lines}}
SELECT * FROM {{sales_verdicts}}
