SELECT
    grouping(sales_year, sales_month, store_type, is_holiday)::INT AS grouping_level,
    sales_year, sales_month, store_type, is_holiday,
    count(*) AS total_records,
    count(DISTINCT store) AS total_stores,
    sum(amount)::DOUBLE AS total_sales,
    avg(amount) AS avg_weekly_sales
FROM ({{report_rows}})
GROUP BY CUBE (sales_year, sales_month, store_type, is_holiday)
HAVING count(*) > 0
