WITH sent AS (
    SELECT regexp_replace(transaction_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FROM {{parse_sales_lines}}
)
SELECT transaction_id,
    CASE WHEN transaction_id IN (SELECT * FROM sent) THEN 'sale_rejected' ELSE 'no_sale' END AS cause,
    count(*) AS statuses, min(status_date) AS first_date, max(status_date) AS last_date
FROM {{filed_statuses}}
ANTI JOIN {{filed_sales}} USING (transaction_id)
GROUP BY transaction_id
