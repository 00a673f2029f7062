-- Enriched rows with decimal amounts. DuckDB divides decimals as doubles, so the statements built on
-- this one cast a quotient back to a decimal before they round it.
SELECT
    *,
    weekly_sales::DECIMAL(28, 6) AS amount,
    markdown_total::DECIMAL(28, 6) AS markdown,
    CASE WHEN store_size < 100000 THEN 'Small Store' WHEN store_size <= 180000 THEN 'Medium Store'
        ELSE 'Large Store' END AS size_group
FROM ({{enrich_weekly_sales}})
