SELECT source, file_name, count(*) AS total_lines,
    count(*) FILTER (line_no = 1) AS skipped_lines,
    count(*) FILTER (line_no <> 1 AND reason IS NULL) AS valid_lines,
    count(reason) AS rejected_lines,
    bool_or(line_no = 1 AND line IN (header, chr(65279) || header)) AS header_ok
FROM {{judged_lines}}
GROUP BY source, file_name
