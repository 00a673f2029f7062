SELECT
    sales_year, week_of_year, is_holiday,
    round(sum(amount), 2)::DOUBLE AS total_weekly_sales,
    round(avg(amount)::DECIMAL(38, 8), 2)::DOUBLE AS avg_weekly_sales,
    count(DISTINCT store) AS total_stores,
    (dense_rank() OVER (PARTITION BY sales_year ORDER BY round(sum(amount), 2) DESC NULLS LAST))::INT AS week_rank
FROM ({{report_rows}})
GROUP BY sales_year, week_of_year, is_holiday
QUALIFY week_rank <= 3
