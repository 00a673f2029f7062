SELECT
    sales_year,
    (row_number() OVER (PARTITION BY sales_year ORDER BY round(sum(amount), 2) DESC, store, dept))::INT AS sales_rank,
    store, dept, store_type,
    round(sum(amount), 2)::DOUBLE AS total_sales,
    count(DISTINCT week_date) AS weeks_reported
FROM ({{report_rows}})
WHERE amount IS NOT NULL
GROUP BY sales_year, store, dept, store_type
QUALIFY sales_rank <= 100
