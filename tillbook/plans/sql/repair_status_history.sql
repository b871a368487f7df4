WITH documents AS (
    SELECT id, CASE WHEN json_valid(status_history) THEN status_history END AS document FROM raw_sales
), json_entries AS (
    SELECT id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry
    FROM (SELECT id, json_extract(document, '$[*]') AS entries FROM documents WHERE json_type(document) = 'ARRAY')
), printed_entries AS (
    SELECT id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry
    FROM (
        SELECT id, regexp_extract_all(document ->> '$', '\{[^{}]*\}') AS entries
        FROM documents
        WHERE json_type(document) = 'VARCHAR' AND regexp_full_match(document ->> '$', '\[(\{[^{}]*\}(\n )?)*\]')
    )
)
SELECT id AS transaction_id, position::INT AS position, status, {{clock_reading}} AS status_date, false AS repaired
FROM (SELECT *, entry ->> '$.status' AS status, entry ->> '$.date' AS written FROM json_entries)
UNION ALL
SELECT id, position::INT,
    regexp_extract_all(entry, '''status'': ''([^'']*)''', 1)[1],
    try_strptime(regexp_extract(entry, 'datetime\((\d+(, \d+){4})', 1), '%Y, %m, %d, %H, %M'),
    true
FROM printed_entries
