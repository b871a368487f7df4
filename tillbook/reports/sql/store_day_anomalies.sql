WITH daily AS {{daily_sales}},
calendar AS (
    SELECT store, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT store, min(sale_date) AS first_day, max(max(sale_date)) OVER () AS last_day FROM daily GROUP BY store)
), judged AS (
    SELECT *, count(*) OVER baseline AS days,
        avg(sales) OVER baseline AS baseline_mean, stddev_samp(sales) OVER baseline AS baseline_sd
    FROM (SELECT store, sale_date, coalesce(sales, 0) AS sales FROM calendar LEFT JOIN daily USING (store, sale_date))
    WINDOW baseline AS (PARTITION BY store ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (days), (sales - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM judged
WHERE days = 28 AND abs(round(z_score, 6)) > 3
