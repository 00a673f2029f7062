SELECT
    store,
    dept,
    earlier + 7 AS first_missing,
    friday - 7 AS last_missing,
    ((friday - earlier) // 7 - 1)::INT AS missing_weeks
FROM (
    SELECT *, lag(friday) OVER (PARTITION BY store, dept ORDER BY friday) AS earlier
    FROM (
        SELECT DISTINCT store, dept, date_trunc('week', week_date)::DATE + 4 AS friday
        FROM dept_week_sales
        WHERE weekly_sales IS NOT NULL
    )
)
WHERE friday - earlier > 7
