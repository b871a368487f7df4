WITH sales AS (
    SELECT *, date_trunc('week', sale_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY currency, cohort_week) AS cohort_sales
    FROM {{flat_sales}}
    WHERE sale_date IS NOT NULL
), lags AS (
    SELECT currency, cohort_week, (greatest(refunded_at::DATE - sale_date, 0) // 7)::INT AS lag_weeks,
        cohort_sales, count(*) AS refunds
    FROM sales
    WHERE refunded_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sum(refunds) OVER (PARTITION BY currency, cohort_week ORDER BY lag_weeks) / cohort_sales
    AS cumulative_rate
FROM lags
