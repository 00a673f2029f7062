SELECT 'enrich' AS stage, 1 AS stage_order, 1 AS finished_in_run, count(*) AS output_rows FROM dept_week_sales
UNION ALL
SELECT 'verify', 2, 1, count(*) FROM ({{verify_enriched_table}})
UNION ALL
SELECT 'reports', 3, 1, sum(result_rows)::BIGINT FROM ({{sales_report_suite}})
UNION ALL
SELECT 'forecast', 4, 2, count(*) FROM dept_week_sales WHERE weekly_sales >= 0
UNION ALL
SELECT 'store_features', 5, 2, count(DISTINCT store) FROM dept_week_sales WHERE weekly_sales >= 0
UNION ALL
SELECT 'clusters', 6, 2, count(DISTINCT store) FROM dept_week_sales WHERE weekly_sales >= 0
