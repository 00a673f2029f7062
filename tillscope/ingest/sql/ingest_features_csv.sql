SELECT
    TRY_CAST(cells[1] AS BIGINT) AS store,
    TRY_CAST(cells[2] AS DATE) AS week_date,
    TRY_CAST(cells[3] AS DOUBLE) AS temperature,
    TRY_CAST(cells[4] AS DOUBLE) AS fuel_price,
    TRY_CAST(cells[5] AS DOUBLE) AS markdown1,
    TRY_CAST(cells[6] AS DOUBLE) AS markdown2,
    TRY_CAST(cells[7] AS DOUBLE) AS markdown3,
    TRY_CAST(cells[8] AS DOUBLE) AS markdown4,
    TRY_CAST(cells[9] AS DOUBLE) AS markdown5,
    TRY_CAST(cells[10] AS DOUBLE) AS cpi,
    TRY_CAST(cells[11] AS DOUBLE) AS unemployment,
    lower(cells[12]) = 'true' AS is_holiday
FROM ({{checked_lines}})
WHERE file_name = 'features.csv' AND reason IS NULL
