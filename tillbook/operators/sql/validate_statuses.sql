WITH sent_statuses AS {{parse_status_lines}}
SELECT * FROM {{status_verdicts}}
