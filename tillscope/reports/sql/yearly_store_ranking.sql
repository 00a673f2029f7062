SELECT
    sales_year, store,
    avg(amount) AS avg_sales,
    (rank() OVER (PARTITION BY sales_year ORDER BY avg(amount)::DECIMAL(38, 9) DESC NULLS LAST))::INT AS store_rank
FROM ({{report_rows}})
GROUP BY sales_year, store
