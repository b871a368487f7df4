WITH sales AS (
    SELECT financials.currency, store AS store_id, financials.raw_amount AS amount, false AS is_new FROM silver_sales
    UNION ALL
    SELECT currency, store_id, amount, true FROM {{feed_sales}}
    WHERE transaction_id NOT IN (SELECT id FROM silver_sales)
), shares AS (
    SELECT *,
        count(*) FILTER (NOT is_new) OVER so_far / nullif(count(*) FILTER (NOT is_new) OVER scope, 0) AS old_share,
        count(*) FILTER (is_new) OVER so_far / nullif(count(*) FILTER (is_new) OVER scope, 0) AS new_share
    FROM (FROM sales UNION ALL SELECT * REPLACE (NULL AS store_id) FROM sales)
    WINDOW scope AS (PARTITION BY currency, store_id), so_far AS (PARTITION BY currency, store_id ORDER BY amount)
)
SELECT currency, store_id, count(*) FILTER (NOT is_new) AS old_sales, count(*) FILTER (is_new) AS new_sales,
    max(abs(old_share - new_share)) AS distance,
    1.63 * sqrt(1 / nullif(old_sales, 0) + 1 / nullif(new_sales, 0)) AS threshold,
    coalesce(distance > threshold, false) AS drifted
FROM shares
GROUP BY currency, store_id
