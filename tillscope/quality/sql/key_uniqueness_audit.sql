SELECT *
FROM (
    SELECT
        'dept_week_sales' AS table_name,
        store,
        dept,
        week_date,
        count(*) AS row_count,
        count(DISTINCT r) AS distinct_rows
    FROM dept_week_sales r GROUP BY ALL
    UNION ALL
    SELECT 'store_week_features', store, NULL, week_date, count(*), count(DISTINCT r)
    FROM store_week_features r GROUP BY ALL
    UNION ALL
    SELECT 'scoring_weeks', store, dept, week_date, count(*), count(DISTINCT r) FROM scoring_weeks r GROUP BY ALL
)
WHERE row_count > 1
