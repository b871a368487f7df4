SELECT coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month, currency, count(*) AS sales,
    sum(entries)::BIGINT AS history_entries, count(DISTINCT metadata.batch_id) AS batches,
    fsum(raw_amount) AS total_amount, min(id) AS first_id, max(id) AS last_id
FROM {{flat_sales}}
JOIN silver_sales USING (id)
GROUP BY ALL
