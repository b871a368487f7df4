WITH documents AS (
    SELECT id, store, status_history,
        CASE WHEN json_valid(financials) THEN financials END AS financials,
        CASE WHEN json_valid(metadata) THEN metadata END AS metadata
    FROM raw_sales
), texts AS (
    SELECT *, trim(financials ->> '$.raw_amount') AS amount, regexp_replace(
        metadata ->> '$.processed_at', '(\d[T ][\d:.]+) ?((UTC|GMT)?[+-]\d\d?(:?\d\d){0,2}|UTC|GMT|[Zz])\s*$', '\1'
    ) AS written
    FROM documents
)
SELECT id AS transaction_id, store AS store_id,
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS raw_amount,
    financials ->> '$.currency' AS currency,
    {{clock_reading}} AS processed_at,
    metadata ->> '$.batch_id' AS batch_id,
    status_history
FROM texts
