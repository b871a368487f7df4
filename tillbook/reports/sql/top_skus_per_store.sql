WITH totals AS (
    SELECT store_id, sku, count(*) AS sales, round(fsum(usd)::DECIMAL(38, 8), 2)::DOUBLE AS total_usd
    FROM {{priced_feed_sales}}
    GROUP BY ALL
)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY total_usd DESC, sku))::INT AS rank,
    sku, sales, total_usd
FROM totals
QUALIFY rank <= 5
