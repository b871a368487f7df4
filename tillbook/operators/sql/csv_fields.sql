-- The fields of every row of `lines` but the first of each file; null if the line cannot be parsed.
WITH cut AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"?[^,]*|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%'
            THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                || regexp_extract(cell, '^"((?:[^"]|"")*)"?(.*)', 2)
            ELSE cell END
    ) AS cells
    FROM lines
    WHERE line_no <> 1
)
SELECT file_name, line_no,
    line <> '' AND NOT regexp_matches(line, '[\r\n]')
        AND list_max(list_transform(cells, lambda cell: length(cell))) <= 131072 AS parsed,
    CASE WHEN parsed THEN list_resize(cells, 5, '') END AS fields
FROM cut
