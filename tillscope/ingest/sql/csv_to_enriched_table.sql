SELECT
    s.store, s.week_date, s.is_holiday, s.dept, s.weekly_sales,
    {{added_columns}}
FROM ({{ingest_sales_csv}}) s
LEFT JOIN (SELECT DISTINCT * FROM ({{ingest_features_csv}})) f USING (store, week_date, is_holiday)
LEFT JOIN (
    SELECT DISTINCT
        TRY_CAST(cells[1] AS BIGINT) AS store,
        cells[2] AS store_type,
        TRY_CAST(cells[3] AS INT) AS store_size
    FROM ({{checked_lines}})
    WHERE file_name = 'stores.csv' AND reason IS NULL
) d USING (store)
