WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1 AS kept
    FROM {{validate_sales}}
    WHERE reason IS NULL
), filed AS (
    SELECT currency, count(*) AS valid_sales, fsum(amount) AS valid_amount,
        count(*) FILTER (NOT kept) AS dropped_sales, coalesce(fsum(amount) FILTER (NOT kept), 0) AS dropped_amount,
        count(*) FILTER (kept) AS silver_count, coalesce(fsum(amount) FILTER (kept), 0) AS silver_amount
    FROM ranked
    GROUP BY currency
), gold AS (
    SELECT currency, sum(total_transactions)::BIGINT AS transactions, fsum(total_sales_usd) AS gold_usd,
        (sum(total_transactions) FILTER (sale_date IS NULL))::BIGINT AS undated
    FROM {{consolidated_kpis}}
    GROUP BY currency
)
SELECT filed.*, coalesce(transactions, 0) AS gold_transactions, coalesce(undated, 0) AS undated_transactions, gold_usd,
    silver_count = gold_transactions AS balanced
FROM filed
LEFT JOIN gold USING (currency)
