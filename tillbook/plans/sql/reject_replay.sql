WITH original AS {{validate_sales}},
retried AS (
    WITH sent_sales AS (
        SELECT * REPLACE (
            translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
            regexp_replace(amount, '^[\s\v\x85\pZ]*(\d+),(\d\d?)[\s\v\x85\pZ]*$', '\1.\2') AS amount
        )
        FROM {{parse_sales_lines}}
        SEMI JOIN (SELECT * FROM original WHERE reason IS NOT NULL) USING (file_name, line_no)
    )
    SELECT * FROM {{sales_verdicts}}
)
SELECT file_name, line_no,
    CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN transaction_id IN (SELECT transaction_id FROM original WHERE reason IS NULL)
            OR row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) > 1 THEN 'duplicate'
        ELSE 'recovered'
    END AS outcome,
    transaction_id, amount, currency
FROM retried
