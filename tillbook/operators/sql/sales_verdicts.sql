-- The rows of `sent_sales` with the first rule that they break, or else with clean fields.
WITH trimmed AS (
    SELECT *, list_transform(
        [transaction_id, store_id, sku, amount, currency],
        lambda field: regexp_replace(coalesce(field, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS clean
    FROM sent_sales
), judged AS (
    SELECT *, CASE
        WHEN NOT parsed THEN 'CSV parse error: '
        WHEN clean[1] = '' THEN 'Missing required field: transaction_id'
        WHEN clean[3] = '' THEN 'Missing required field: sku'
        WHEN clean[5] NOT IN ('CLP', 'PEN', 'ARS') THEN concat('Invalid currency: ', currency)
        WHEN NOT regexp_full_match(clean[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            OR isfinite(try_cast(clean[4] AS DOUBLE)) IS NOT TRUE
            THEN concat('Financial anomaly: could not convert string to float: ''', amount, '''')
        WHEN try_cast(clean[4] AS DOUBLE) <= 0 THEN 'Financial anomaly: Amount debe ser positivo'
    END AS reason
    FROM trimmed
)
SELECT * EXCLUDE (parsed, clean, transaction_id, store_id, sku, amount, currency),
    CASE WHEN reason IS NULL THEN clean[1] END AS transaction_id,
    CASE WHEN reason IS NULL THEN clean[2] END AS store_id,
    CASE WHEN reason IS NULL THEN clean[3] END AS sku,
    CASE WHEN reason IS NULL THEN try_cast(clean[4] AS DOUBLE) END AS amount,
    CASE WHEN reason IS NULL THEN clean[5] END AS currency
FROM judged
