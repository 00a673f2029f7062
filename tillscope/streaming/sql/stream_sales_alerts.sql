SELECT DISTINCT
    report_id, store, dept, week_date, weekly_sales, history_mean, history_stddev,
    (weekly_sales - history_mean) / history_stddev AS z_score
FROM sales_feed
JOIN (
    SELECT store, dept, avg(weekly_sales) AS history_mean, stddev_samp(weekly_sales) AS history_stddev
    FROM dept_week_sales
    GROUP BY store, dept
    HAVING count(weekly_sales) >= 30 AND count(DISTINCT weekly_sales) > 1
) USING (store, dept)
WHERE abs(z_score) > 3
