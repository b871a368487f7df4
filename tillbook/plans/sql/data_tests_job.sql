WITH staged AS {{stg_sales}},
enriched AS {{int_sales_enriched}},
fact AS {{fct_sales_job}},
cells(model, column_name, value) AS (
    SELECT 'stg_sales', unnest(['transaction_id', 'store_id', 'raw_amount', 'currency']),
        unnest([transaction_id, store_id, raw_amount::VARCHAR, currency])
    FROM staged
    UNION ALL
    SELECT 'int_sales_enriched', unnest(['transaction_id', 'is_refunded']),
        unnest([transaction_id, is_refunded::VARCHAR])
    FROM enriched
    UNION ALL
    SELECT 'fct_sales', unnest(['store_id', 'sale_date', 'total_sales_usd', 'total_transactions']),
        unnest([store_id, sale_date::VARCHAR, total_sales_usd::VARCHAR, total_transactions::VARCHAR])
    FROM fact
    UNION ALL
    SELECT 'ref_exchange_rates', unnest(['currency', 'rate_to_usd']), unnest([currency, rate_to_usd::VARCHAR])
    FROM ref_exchange_rates
), tests AS (
    SELECT model, unnest(column_names) AS column_name, test
    FROM (VALUES
        ('stg_sales', 'not_null', ['transaction_id', 'store_id', 'raw_amount', 'currency']),
        ('stg_sales', 'unique', ['transaction_id']),
        ('stg_sales', 'accepted_values', ['currency']),
        ('int_sales_enriched', 'not_null', ['transaction_id', 'is_refunded']),
        ('int_sales_enriched', 'unique', ['transaction_id']),
        ('fct_sales', 'not_null', ['store_id', 'sale_date', 'total_sales_usd', 'total_transactions']),
        ('ref_exchange_rates', 'not_null', ['currency', 'rate_to_usd']),
        ('ref_exchange_rates', 'unique', ['currency']),
        ('ref_exchange_rates', 'accepted_values', ['currency'])
    ) AS listed(model, test, column_names)
), counted AS (
    SELECT model, column_name, test, CASE test
        WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT
        WHEN 'unique' THEN count(value) FILTER (copies > 1)
        ELSE count(value) FILTER (value NOT IN ('CLP', 'PEN', 'ARS'))
    END AS failures
    FROM tests
    LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (model, column_name)
    GROUP BY model, column_name, test
    UNION ALL
    SELECT 'int_sales_enriched', 'amount_usd', 'amount_usd_positive', count(*) FROM {{dq_amount_usd_positive}}
)
SELECT *, failures = 0 AS passed FROM counted
