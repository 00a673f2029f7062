SELECT 'enriched' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({{enrich_weekly_sales}}))
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
