SELECT
    table_name,
    column_name,
    row_count,
    row_count - filled AS null_count,
    100 * null_count / nullif(row_count, 0) AS null_percent
FROM (
    UNPIVOT (
        SELECT 'dept_week_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dept_week_sales
        UNION ALL BY NAME
        SELECT 'store_week_features' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM store_week_features
        UNION ALL BY NAME
        SELECT 'stores' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM stores
        UNION ALL BY NAME
        SELECT 'scoring_weeks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM scoring_weeks
    )
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
