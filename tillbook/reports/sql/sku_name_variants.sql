WITH names AS (
    SELECT sku, count(*) AS sales, translate(
        regexp_replace(sku, '[ [:punct:]]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded
    FROM {{feed_sales}}
    GROUP BY sku
)
SELECT sku, sales, first_value(sku) OVER alike AS usual_sku, first_value(sales) OVER alike AS usual_sku_sales
FROM names
WINDOW alike AS (PARTITION BY folded ORDER BY sales DESC, sku)
QUALIFY sku <> usual_sku
