WITH actuals AS (
    SELECT store, dept, week_date, sum(weekly_sales::DECIMAL(28, 6))::DOUBLE AS actual
    FROM dept_week_sales
    WHERE weekly_sales >= 0
    GROUP BY ALL
)
SELECT
    dept,
    count(*) AS pair_count,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    avg(abs(forecast - actual)) AS mae,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg((forecast - actual) ** 2) / var_pop(actual) END AS r2
FROM actuals
JOIN (SELECT store, dept, week_date + 364 AS week_date, actual AS forecast FROM actuals) USING (store, dept, week_date)
GROUP BY ROLLUP (dept)
HAVING count(*) > 0
