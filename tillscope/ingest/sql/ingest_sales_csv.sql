SELECT
    TRY_CAST(cells[1] AS BIGINT) AS store,
    TRY_CAST(cells[2] AS BIGINT) AS dept,
    TRY_CAST(cells[3] AS DATE) AS week_date,
    TRY_CAST(cells[4] AS DOUBLE) AS weekly_sales,
    lower(cells[5]) = 'true' AS is_holiday
FROM ({{checked_lines}})
WHERE file_name = 'train.csv' AND reason IS NULL
