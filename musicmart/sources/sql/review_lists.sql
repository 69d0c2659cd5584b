-- The review documents whose first key holds a list.
SELECT file_path, run_date, json_keys(doc)[1] AS track_id, json_extract(doc, '$.*')[1] AS items
FROM {document_files}
WHERE feed = 'review_docs' AND ends_with(file_path, '.json') AND track_id <> '' AND json_type(items) = 'ARRAY'
