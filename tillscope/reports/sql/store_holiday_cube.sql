SELECT
    store, is_holiday,
    grouping(store, is_holiday)::INT AS grouping_level,
    sum(amount)::DOUBLE AS total_weekly_sales,
    avg(amount) AS avg_weekly_sales,
    count(*) AS record_count
FROM ({{report_rows}})
GROUP BY CUBE (store, is_holiday)
HAVING count(*) > 0
