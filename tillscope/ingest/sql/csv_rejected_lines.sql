SELECT upload_id, line_number, file_name, reason, line_text
FROM ({{checked_lines}})
WHERE reason IS NOT NULL
