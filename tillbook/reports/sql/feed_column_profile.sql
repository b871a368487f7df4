WITH cells(table_name, column_name, value) AS (
    SELECT 'sales_feed', unnest(['transaction_id', 'store_id', 'sku', 'amount', 'currency']),
        unnest([transaction_id, store_id, sku, amount, currency])
    FROM sales_feed
    UNION ALL
    SELECT 'status_feed', unnest(['transaction_id', 'status_name', 'status_date']),
        unnest([transaction_id, status_name, status_date])
    FROM status_feed
), profiled(table_name, column_name) AS (
    SELECT 'sales_feed', unnest(['transaction_id', 'store_id', 'sku', 'amount', 'currency'])
    UNION ALL
    SELECT 'status_feed', unnest(['transaction_id', 'status_name', 'status_date'])
), marked AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies,
        regexp_full_match(value, '[\s\v\x85\pZ]*') AS blank
    FROM cells
)
SELECT table_name, column_name, count(copies) AS total_rows, count(copies) - count(value) AS null_rows,
    count(*) FILTER (blank) AS blank_rows,
    count(*) FILTER (NOT blank AND regexp_matches(value, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')) AS padded_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM profiled
LEFT JOIN marked USING (table_name, column_name)
GROUP BY table_name, column_name
