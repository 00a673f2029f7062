WITH valid AS (
    SELECT *, weekofyear(week_date) AS week_of_year, max(week_date) OVER () - week_date < 182 AS is_recent
    FROM dept_week_sales
    WHERE weekly_sales >= 0
), past AS (
    SELECT *, avg(weekly_sales) OVER (PARTITION BY store, dept) AS level FROM valid WHERE NOT is_recent
), factors AS (
    SELECT dept, week_of_year, sum(weekly_sales) / nullif(sum(level), 0) AS factor FROM past GROUP BY ALL
)
SELECT
    store, dept, week_date, weekly_sales,
    coalesce(level, dept_level, (SELECT avg(weekly_sales) FROM past)) * coalesce(factor, 1) AS prediction
FROM valid
LEFT JOIN (SELECT DISTINCT store, dept, level FROM past) USING (store, dept)
LEFT JOIN (SELECT dept, avg(weekly_sales) AS dept_level FROM past GROUP BY ALL) USING (dept)
LEFT JOIN factors USING (dept, week_of_year)
WHERE is_recent
