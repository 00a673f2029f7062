SELECT upload_id, file_name, count(line_text) - count(reason) AS good_lines, count(reason) AS bad_lines
FROM csv_uploads
SEMI JOIN ({{raw_columns}}) USING (file_name)
LEFT JOIN ({{checked_lines}}) USING (upload_id, file_name)
GROUP BY upload_id, file_name
