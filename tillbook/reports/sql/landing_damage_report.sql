WITH judged AS (
    SELECT *, CASE WHEN json_valid(status_history) THEN status_history END AS document,
        json_type(document) = 'VARCHAR' AND regexp_full_match(document ->> '$', '\[(\{[^{}]*\}(\n )?)*\]') AS salvaged
    FROM {{stg_sales}}
)
SELECT batch_id, count(*) AS landed_rows, count(*) FILTER (salvaged) AS salvaged_histories,
    count(*) FILTER ((salvaged OR json_type(document) = 'ARRAY') IS NOT TRUE) AS unreadable_histories,
    count(*) FILTER (raw_amount IS NULL OR currency IS NULL) AS unreadable_financials
FROM judged
GROUP BY batch_id
