SELECT *, list_position(['CREATED', 'PENDING', 'COMPLETED', 'REFUNDED'], status_name) AS stage
FROM {{validate_statuses}}
WHERE reason IS NULL
