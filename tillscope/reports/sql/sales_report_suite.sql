SELECT 'store_efficiency_segments' AS report, count(*) AS result_rows, coalesce(sum(total_sales), 0) AS control_total
FROM ({{store_efficiency_segments}})
UNION ALL
SELECT 'volatile_stores', count(*), coalesce(sum(avg_store_week_sales), 0) FROM ({{volatile_stores}})
UNION ALL
SELECT 'markdown_lift', count(*), coalesce(sum(avg_sales_with_markdown), 0) FROM ({{markdown_lift}})
UNION ALL
SELECT 'economic_condition_sales', count(*), coalesce(sum(total_sales), 0) FROM ({{economic_condition_sales}})
UNION ALL
SELECT 'promotion_dependency', count(*), coalesce(sum(promo_sales), 0) FROM ({{promotion_dependency}})
UNION ALL
SELECT 'leading_departments', count(*), coalesce(sum(total_sales_from_top_rank), 0) FROM ({{leading_departments}})
UNION ALL
SELECT 'holiday_lift', count(*), coalesce(sum(avg_sales_holiday), 0) FROM ({{holiday_lift}})
UNION ALL
SELECT 'peak_weeks', count(*), coalesce(sum(total_weekly_sales), 0) FROM ({{peak_weeks}})
UNION ALL
SELECT 'department_contribution', count(*), coalesce(sum(dept_sales), 0) FROM ({{department_contribution}})
UNION ALL
SELECT 'store_department_outliers', count(*), coalesce(sum(store_dept_sales), 0) FROM ({{store_department_outliers}})
UNION ALL
SELECT 'monthly_moving_average', count(*), coalesce(sum(moving_avg_3_months), 0) FROM ({{monthly_moving_average}})
UNION ALL
SELECT 'type_year_holiday_cube', count(*), coalesce(sum(total_sales), 0) FROM ({{type_year_holiday_cube}})
