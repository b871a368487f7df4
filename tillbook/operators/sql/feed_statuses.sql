-- Every valid status record once.
SELECT DISTINCT *, list_position(['CREATED', 'PENDING', 'COMPLETED', 'REFUNDED'], status_name) AS stage
FROM {{checked_status_feed}}
WHERE reason IS NULL
