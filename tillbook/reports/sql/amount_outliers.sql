WITH centred AS (
    SELECT *, median(amount) OVER product AS median_amount, count(*) OVER product AS sales
    FROM {{feed_sales}}
    WINDOW product AS (PARTITION BY sku, currency)
), spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY sku, currency) AS mad FROM centred
)
SELECT transaction_id, sku, currency, amount, median_amount, mad, 0.6745 * (amount - median_amount) / mad AS score
FROM spread
WHERE sales >= 5 AND mad > 0 AND abs(0.6745 * (amount - median_amount) / nullif(mad, 0)) > 3.5
