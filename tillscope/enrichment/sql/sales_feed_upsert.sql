WITH reports AS (SELECT store, dept, week_date, weekly_sales, is_holiday, report_id FROM ({{current_reports}}))
SELECT store, dept, week_date, weekly_sales, is_holiday, NULL::BIGINT AS report_id, 'kept' AS change_kind
FROM dept_week_sales ANTI JOIN reports USING (store, dept, week_date)
UNION ALL
SELECT *, 'updated' FROM reports SEMI JOIN dept_week_sales USING (store, dept, week_date)
UNION ALL
SELECT *, 'inserted' FROM reports ANTI JOIN dept_week_sales USING (store, dept, week_date)
