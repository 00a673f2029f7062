SELECT
    file_name, column_name, column_position,
    count(line_text) FILTER (reason IS NULL) AS row_count,
    count(reason) AS bad_lines,
    count(line_text) FILTER (reason IS NULL AND cells[column_position] IS NULL) AS null_count
FROM (
    SELECT file_name, unnest(column_names) AS column_name, generate_subscripts(column_names, 1)::INT AS column_position
    FROM ({{raw_columns}})
)
LEFT JOIN ({{checked_lines}}) USING (file_name)
GROUP BY file_name, column_name, column_position
