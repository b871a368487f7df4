WITH earlier AS {{fct_sales_from_silver}},
compared AS (
    SELECT coalesce(earlier.store_id, later.store_id) AS store_id,
        coalesce(earlier.sale_date, later.sale_date) AS sale_date,
        coalesce(earlier.currency, later.currency) AS currency,
        CASE WHEN earlier.currency IS NULL THEN 'added' WHEN later.currency IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        earlier.total_transactions AS old_transactions, later.total_transactions AS new_transactions,
        earlier.total_sales_usd AS old_sales_usd, later.total_sales_usd AS new_sales_usd,
        earlier.refund_rate AS old_refund_rate, later.refund_rate AS new_refund_rate
    FROM earlier
    FULL JOIN {{gold_incremental_refresh}} AS later
        ON earlier.store_id = later.store_id AND earlier.currency = later.currency
        AND earlier.sale_date IS NOT DISTINCT FROM later.sale_date
)
SELECT * FROM compared
WHERE (sale_date IS NULL OR sale_date <= (SELECT max(sale_date) FROM earlier))
    AND (old_transactions IS DISTINCT FROM new_transactions
        OR old_sales_usd IS DISTINCT FROM new_sales_usd
        OR old_refund_rate IS DISTINCT FROM new_refund_rate)
