WITH per_column AS ({{enriched_nulls}})
SELECT *, observed > threshold AS passed
FROM (
    SELECT 'row_count' AS check_name, max(row_count) AS observed, 100000::BIGINT AS threshold FROM per_column
    UNION ALL
    SELECT 'column_count', count(*), 10 FROM per_column
    UNION ALL
    SELECT 'nulls_' || column_name, null_count, NULL FROM per_column
)
