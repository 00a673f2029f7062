SELECT
    store, sales_year, sales_month,
    sum(amount)::DOUBLE AS total_weekly_sales,
    (row_number() OVER (PARTITION BY store ORDER BY sum(amount) DESC NULLS LAST, sales_year, sales_month))::INT
        AS sales_rank
FROM ({{report_rows}})
GROUP BY store, sales_year, sales_month
