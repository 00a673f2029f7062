SELECT
    s.store, s.week_date, s.is_holiday, s.dept, s.weekly_sales,
    {{added_columns}}
FROM dept_week_sales s
LEFT JOIN (SELECT DISTINCT * FROM store_week_features) f USING (store, week_date, is_holiday)
LEFT JOIN stores d USING (store)
