SELECT currency, from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS sales,
    favg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY currency, from_status) AS share
FROM {{stored_steps}}
WHERE to_status IS NOT NULL
GROUP BY currency, from_status, to_status
