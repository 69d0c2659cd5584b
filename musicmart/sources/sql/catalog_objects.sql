-- Stored catalogue documents and response entries alike, each with the columns that order its versions.
SELECT replace(feed, '_docs', 's') AS kind, true AS is_stored, run_date, file_path, doc
FROM {document_files}
WHERE ends_with(file_path, '.json')
UNION ALL BY NAME
SELECT *, false AS is_stored FROM {response_entries}
