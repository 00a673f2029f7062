WITH lines AS (
    SELECT
        upload_id, file_name, line_number, line_text,
        CASE WHEN regexp_full_match(ended, '(("([^"]|"")*"|[^",]*),)*') THEN [
            CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(ended, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS contents
    FROM (
        SELECT *, if(line_number = 1, lower(regexp_replace(line_text, '^\x{FEFF}', '')), line_text) || ',' AS ended
        FROM ({{upload_lines}})
    )
), headers AS (
    SELECT upload_id, len(contents) AS width, [list_position(contents, name) FOR name IN names] AS places
    FROM lines JOIN (
        SELECT file_name, [
            CASE name WHEN 'week_date' THEN 'date' WHEN 'is_holiday' THEN 'isholiday' ELSE replace(name, 'store_', '') END
            FOR name IN column_names
        ] AS names
        FROM ({{raw_columns}})
    ) USING (file_name)
    WHERE line_number = 1 AND list_sort([name FOR name IN contents IF list_contains(names, name)]) = list_sort(names)
), cells AS (
    SELECT *, [nullif(nullif(contents[place], ''), 'NA') FOR place IN places] AS cells
    FROM lines JOIN ({{raw_columns}}) USING (file_name) LEFT JOIN headers USING (upload_id)
    WHERE line_number > 1 AND line_text <> ''
), judged AS (
    SELECT
        upload_id, line_number, file_name,
        CASE
            WHEN width IS NULL THEN 'bad_header'
            WHEN len(contents) = width AND NOT {{has_unfitting_cell}} THEN 'loaded'
            ELSE 'bad_line'
        END AS status,
        CASE WHEN status = 'loaded' THEN map(column_names, cells) END AS own
    FROM cells
)
SELECT
    upload_id, line_number, file_name, status,
    own['store']::BIGINT AS store,
    own['dept']::BIGINT AS dept,
    own['week_date']::DATE AS week_date,
    own['weekly_sales']::DOUBLE AS weekly_sales,
    own['is_holiday']::BOOLEAN AS is_holiday,
    own['temperature']::DOUBLE AS temperature,
    own['fuel_price']::DOUBLE AS fuel_price,
    own['markdown1']::DOUBLE AS markdown1,
    own['markdown2']::DOUBLE AS markdown2,
    own['markdown3']::DOUBLE AS markdown3,
    own['markdown4']::DOUBLE AS markdown4,
    own['markdown5']::DOUBLE AS markdown5,
    own['cpi']::DOUBLE AS cpi,
    own['unemployment']::DOUBLE AS unemployment,
    own['store_type'] AS store_type,
    own['store_size']::INT AS store_size
FROM judged
