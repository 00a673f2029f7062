SELECT
    store, dept,
    count(*) AS total_weeks,
    min(week_date) AS first_week,
    if(count(DISTINCT week_sales) > 1, regr_slope(week_sales, elapsed), 0) AS slope_per_week,
    if(count(DISTINCT week_sales) > 1, regr_intercept(week_sales, elapsed), min(week_sales)) AS start_level,
    if(count(DISTINCT week_sales) > 1, corr(week_sales, elapsed) ** 2, NULL) AS r2
FROM (SELECT *, (week_date - min(week_date) OVER (PARTITION BY store, dept)) / 7 AS elapsed FROM ({{weekly_totals}}))
GROUP BY store, dept
HAVING total_weeks >= 30
