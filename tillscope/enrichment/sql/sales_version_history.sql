WITH reports AS (
    SELECT
        store, dept, week_date, weekly_sales, is_holiday, report_id,
        (row_number() OVER in_order)::INT AS version_number,
        reported_at AS valid_from,
        lead(reported_at) OVER in_order AS valid_to
    FROM (SELECT DISTINCT * FROM sales_feed)
    WINDOW in_order AS (PARTITION BY store, dept, week_date ORDER BY reported_at, report_id)
), versions AS (
    FROM reports
    UNION ALL
    SELECT store, dept, week_date, s.weekly_sales, s.is_holiday, NULL, 0, NULL, r.valid_from
    FROM dept_week_sales s LEFT JOIN (FROM reports WHERE version_number = 1) r USING (store, dept, week_date)
)
SELECT *, valid_to IS NULL AS is_current FROM versions
