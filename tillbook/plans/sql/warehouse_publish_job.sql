WITH landed AS (
    SELECT ['built'] AS phases, count(*) AS row_count, sum(raw_amount) AS total FROM {{stg_sales}}
    UNION ALL SELECT ['staged', 'published'], count(*), sum(financials.raw_amount) FROM silver_sales
), relations AS (
    SELECT phases, unnest(['stg_sales', 'int_sales_enriched']) AS relation, 'view' AS kind, row_count, total FROM landed
    UNION ALL SELECT phases, 'raw_sales', 'table', row_count, NULL FROM landed
    UNION ALL SELECT ['built', 'staged', 'published'], 'ref_exchange_rates', 'table', count(*), NULL
    FROM ref_exchange_rates
    UNION ALL SELECT ['built', 'staged'], 'fct_sales', 'table', count(*), sum(total_sales_usd) FROM {{fct_sales_job}}
    UNION ALL SELECT ['built', 'staged'], 'sales_metrics', 'table', count(*), sum(total_revenue)
    FROM {{sales_metrics_job}}
    UNION ALL SELECT ['published'], 'fct_sales', 'table', count(*), sum(total_sales_usd) FROM {{fct_sales_from_silver}}
    UNION ALL SELECT ['published'], 'sales_metrics', 'table', count(DISTINCT (store, financials.currency)),
        sum(financials.raw_amount)
    FROM silver_sales
)
SELECT unnest(phases) AS phase, relation, kind, row_count, total FROM relations
