WITH checked AS (
    SELECT source, drop_date, split_part(reason, ':', 1) AS rule, reason FROM {{judged_lines}} WHERE line_no <> 1
), rules AS (
    SELECT source, drop_date, rule, count(*) AS rejected_lines FROM checked WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT today.*, checked_lines, today.rejected_lines / checked_lines AS reject_share,
    coalesce(yesterday.rejected_lines, 0) AS previous_rejected
FROM rules AS today
JOIN (SELECT source, drop_date, count(*) AS checked_lines FROM checked GROUP BY ALL) USING (source, drop_date)
LEFT JOIN rules AS yesterday
    ON yesterday.source = today.source AND yesterday.rule = today.rule AND yesterday.drop_date = today.drop_date - 1
