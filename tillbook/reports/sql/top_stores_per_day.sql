WITH totals AS (
    SELECT sale_date, store, count(*) AS transactions, round(fsum(usd)::DECIMAL(38, 8), 2)::DOUBLE AS total_usd
    FROM {{priced_sales}}
    WHERE store <> ''
    GROUP BY ALL
)
SELECT sale_date, (row_number() OVER (PARTITION BY sale_date ORDER BY total_usd DESC, store))::INT AS rank,
    store, transactions, total_usd
FROM totals
QUALIFY rank <= 5
