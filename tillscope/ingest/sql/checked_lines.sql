-- The data lines, with NA and empty fields as null cells, and the reason for rejecting the bad ones.
SELECT
    *,
    CASE
        WHEN len(cells) <> len(column_types) THEN 'field_count'
        WHEN {{has_unfitting_cell}} THEN 'bad_value'
    END AS reason
FROM (SELECT *, [nullif(nullif(field, ''), 'NA') FOR field IN fields] AS cells FROM ({{upload_lines}}))
JOIN ({{raw_columns}}) USING (file_name)
WHERE line_number > 1 AND line_text <> ''
