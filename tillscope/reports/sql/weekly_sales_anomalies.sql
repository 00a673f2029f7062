WITH weeks AS ({{weekly_totals}}), series AS (
    SELECT store, dept, avg(week_sales) AS series_mean, stddev_samp(week_sales) AS series_stddev
    FROM weeks
    GROUP BY store, dept
    HAVING count(*) >= 30 AND count(DISTINCT week_sales) > 1
)
SELECT *, (week_sales - series_mean) / series_stddev AS z_score
FROM weeks JOIN series USING (store, dept)
WHERE abs(z_score) > 3
