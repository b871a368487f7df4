SELECT source, file_name, split_part(coalesce(reason, 'valid'), ':', 1) AS outcome, count(*) AS lines,
    fsum(amount) AS total_amount
FROM (
    SELECT 'sales' AS source, file_name, reason, amount FROM {{validate_sales}}
    UNION ALL
    SELECT 'logs', file_name, reason, NULL FROM {{validate_statuses}}
)
GROUP BY ALL
