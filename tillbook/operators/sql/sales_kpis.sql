-- The gold KPIs of `converted_sales`. Going through eight decimals rids a double of its noise before it is rounded.
SELECT store_id, sale_date, currency,
    count(transaction_id) AS total_transactions,
    round(fsum(amount_usd)::DECIMAL(38, 8), 2)::DOUBLE AS total_sales_usd,
    round(favg(conversion_time_hours)::DECIMAL(38, 8), 2)::DOUBLE AS avg_conversion_time,
    round(10000 * count(*) FILTER (is_refunded) / nullif(count(transaction_id), 0)) / 100 AS refund_rate,
    round(favg(amount_usd)::DECIMAL(38, 8), 2)::DOUBLE AS ticket_promedio_usd
FROM converted_sales
GROUP BY store_id, sale_date, currency
