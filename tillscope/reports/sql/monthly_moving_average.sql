SELECT
    sales_year, sales_month,
    round(sum(amount), 2)::DOUBLE AS monthly_sales,
    round(avg(amount)::DECIMAL(38, 8), 2)::DOUBLE AS avg_weekly_sales,
    count(*) AS total_records,
    round((avg(round(sum(amount), 2)) OVER recent)::DECIMAL(38, 4), 2)::DOUBLE AS moving_avg_3_months
FROM ({{report_rows}})
GROUP BY sales_year, sales_month
WINDOW recent AS (ORDER BY sales_year, sales_month ROWS 2 PRECEDING)
