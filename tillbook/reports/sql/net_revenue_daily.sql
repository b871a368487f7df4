WITH sales AS {{priced_sales}},
bookings AS (
    SELECT store, sale_date AS booking_date, usd AS sold, NULL::DOUBLE AS refunded FROM sales
    UNION ALL
    SELECT store, refunded_at::DATE, NULL, usd FROM sales WHERE refunded_at IS NOT NULL
)
SELECT store, booking_date, count(sold) AS sales, count(refunded) AS refunds,
    round(coalesce(fsum(sold), 0)::DECIMAL(38, 8), 2)::DOUBLE AS gross_usd,
    round(coalesce(fsum(refunded), 0)::DECIMAL(38, 8), 2)::DOUBLE AS refunded_usd,
    round(fsum(coalesce(sold, -refunded))::DECIMAL(38, 8), 2)::DOUBLE AS net_usd
FROM bookings
GROUP BY store, booking_date
