SELECT
    store,
    sum(amount)::DOUBLE AS total_weekly_sales,
    avg(amount) AS avg_weekly_sales,
    max(weekly_sales) AS max_weekly_sales
FROM ({{report_rows}})
GROUP BY store
