SELECT
    store, dept, sales_year, sales_month,
    sum(amount)::DOUBLE AS monthly_sales,
    avg(sum(amount)) OVER (PARTITION BY store, dept ORDER BY sales_year, sales_month ROWS 2 PRECEDING)
        AS moving_avg_3_months
FROM ({{report_rows}})
GROUP BY store, dept, sales_year, sales_month
