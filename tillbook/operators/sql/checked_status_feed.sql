WITH sent_statuses AS (SELECT *, true AS parsed FROM status_feed)
SELECT * FROM {{status_verdicts}}
