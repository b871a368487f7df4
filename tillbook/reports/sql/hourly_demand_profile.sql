SELECT *, sales / sum(sales) OVER (PARTITION BY store) AS store_share,
    row_number() OVER (PARTITION BY store ORDER BY sales DESC, weekday, hour) = 1 AS is_peak
FROM (
    SELECT store, isodow(created_at)::INT AS weekday, hour(created_at)::INT AS hour, count(*) AS sales
    FROM {{flat_sales}}
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
