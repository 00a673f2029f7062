SELECT *, (dense_rank() OVER (PARTITION BY week_date, store_type ORDER BY dept_sales DESC))::INT AS dept_rank
FROM (
    SELECT
        week_date,
        store_type,
        dept,
        round(sum(weekly_sales::DECIMAL(28, 6)), 2)::DOUBLE AS dept_sales,
        count(*) AS total_stores
    FROM ({{current_reports}}) LEFT JOIN stores USING (store)
    WHERE weekly_sales IS NOT NULL
    GROUP BY ALL
)
QUALIFY dept_rank <= 3
