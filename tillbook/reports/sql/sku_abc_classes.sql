WITH ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(total) OVER best AS so_far, sum(total) OVER () AS overall
    FROM (SELECT sku, round(fsum(usd)::DECIMAL(38, 8), 2) AS total FROM {{priced_feed_sales}} GROUP BY sku)
    WINDOW best AS (ORDER BY total DESC, sku)
)
SELECT sku, rank, total::DOUBLE AS total_usd, so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
    CASE WHEN so_far - total < 0.8 * overall THEN 'A' WHEN so_far - total < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
