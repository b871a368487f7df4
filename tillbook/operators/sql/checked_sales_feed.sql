WITH sent_sales AS (SELECT *, true AS parsed FROM sales_feed)
SELECT * FROM {{sales_verdicts}}
