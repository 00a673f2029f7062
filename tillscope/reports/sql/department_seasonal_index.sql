SELECT
    dept, week_of_year,
    count(*) AS total_records,
    avg(amount) AS avg_weekly_sales,
    CASE WHEN min(usual) > 0 THEN avg(amount) / min(usual) END AS seasonal_index
FROM (SELECT *, avg(amount) OVER (PARTITION BY dept) AS usual FROM ({{report_rows}}))
WHERE amount IS NOT NULL
GROUP BY dept, week_of_year
