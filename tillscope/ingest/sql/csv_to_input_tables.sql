WITH good AS (
    FROM ({{checked_lines}}) WHERE reason IS NULL
), listed AS (
    SELECT DISTINCT TRY_CAST(cells[1] AS BIGINT) AS store, cells[2], TRY_CAST(cells[3] AS INT)
    FROM good
    WHERE file_name = 'stores.csv'
), scoring AS (
    SELECT DISTINCT
        TRY_CAST(cells[1] AS BIGINT) AS store,
        TRY_CAST(cells[2] AS BIGINT) AS dept,
        TRY_CAST(cells[3] AS DATE) AS week_date,
        lower(cells[4])
    FROM good
    WHERE file_name = 'test.csv'
), judged (table_name, null_key, versions) AS (
    SELECT 'dept_week_sales', store IS NULL OR dept IS NULL OR week_date IS NULL, 1 FROM ({{ingest_sales_csv}})
    UNION ALL
    SELECT 'store_week_features', store IS NULL OR week_date IS NULL, count(*) OVER (PARTITION BY store, week_date)
    FROM (SELECT DISTINCT * FROM ({{ingest_features_csv}}))
    UNION ALL
    SELECT 'stores', store IS NULL, count(*) OVER (PARTITION BY store) FROM listed
    UNION ALL
    SELECT
        'scoring_weeks',
        store IS NULL OR dept IS NULL OR week_date IS NULL,
        count(*) OVER (PARTITION BY store, dept, week_date)
    FROM scoring
)
SELECT
    table_name,
    count(*) FILTER (NOT null_key AND versions = 1) AS stored_rows,
    count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (NOT null_key AND versions > 1) AS conflicting_rows
FROM (VALUES ('dept_week_sales'), ('store_week_features'), ('stores'), ('scoring_weeks')) AS named (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
