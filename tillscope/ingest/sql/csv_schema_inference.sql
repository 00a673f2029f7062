WITH cells AS (
    SELECT
        upload_id, file_name, line_number,
        len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS field
    FROM ({{upload_lines}})
    WHERE line_text <> ''
)
SELECT
    upload_id, column_position, h.file_name, h.field AS header_name,
    CASE
        WHEN count(v.field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v.field, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(
            regexp_full_match(v.field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (year(TRY_CAST(v.field AS DATE)) > 0) IS TRUE
        ) THEN 'date'
        WHEN bool_and(lower(v.field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(v.field) AS value_count
FROM (FROM cells WHERE line_number = 1) h
LEFT JOIN (FROM cells WHERE line_number > 1 AND field NOT IN ('', 'NA')) v USING (upload_id, width, column_position)
GROUP BY upload_id, column_position, h.file_name, h.field
