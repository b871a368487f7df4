WITH daily AS {{daily_sales}}
SELECT earlier.store, earlier.sale_date + 1 AS gap_start, later.sale_date - 1 AS gap_end,
    (later.sale_date - earlier.sale_date - 1)::INT AS silent_days,
    earlier.sales AS sales_before, later.sales AS sales_after
FROM daily AS earlier
ASOF JOIN daily AS later ON earlier.store = later.store AND earlier.sale_date < later.sale_date
WHERE earlier.store <> '' AND silent_days >= 2
