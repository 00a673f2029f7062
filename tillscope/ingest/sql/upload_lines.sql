-- Every line of every upload of the four datasets.
SELECT upload_id, file_name, line_number::INT AS line_number, line_text, string_split(line_text, ',') AS fields
FROM (
    SELECT upload_id, file_name, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT upload_id, file_name, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM csv_uploads)
)
WHERE file_name IN ('train.csv', 'features.csv', 'stores.csv', 'test.csv')
