SELECT store, dept, week_date, sum(weekly_sales::DECIMAL(28, 6))::DOUBLE AS week_sales
FROM dept_week_sales
WHERE weekly_sales IS NOT NULL
GROUP BY ALL
