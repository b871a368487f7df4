-- The rows of `sent_statuses` with the first rule that they break, or else with clean fields.
WITH trimmed AS (
    SELECT *, status_date AS written, list_transform(
        [transaction_id, status_name, status_date],
        lambda field: regexp_replace(coalesce(field, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS clean
    FROM sent_statuses
), typed AS (
    SELECT *, {{clock_reading}} AS reading FROM trimmed
), judged AS (
    SELECT *, CASE
        WHEN NOT parsed THEN 'CSV parse error: '
        WHEN clean[1] = '' THEN 'Missing required field: transaction_id'
        WHEN clean[2] = '' THEN 'Missing required field: status_name'
        WHEN clean[3] = '' THEN 'Missing required field: status_date'
        WHEN clean[2] NOT IN ('CREATED', 'PENDING', 'COMPLETED', 'REFUNDED') THEN 'Invalid status: ' || status_name
        WHEN reading IS NULL THEN 'Invalid date: ' || status_date
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (parsed, written, clean, reading, transaction_id, status_name, status_date),
    CASE WHEN reason IS NULL THEN clean[1] END AS transaction_id,
    CASE WHEN reason IS NULL THEN clean[2] END AS status_name,
    CASE WHEN reason IS NULL THEN reading END AS status_date
FROM judged
