SELECT store_type, is_holiday, avg(amount) AS avg_weekly_sales, stddev_samp(weekly_sales) AS stddev_weekly_sales
FROM ({{report_rows}})
GROUP BY ALL
