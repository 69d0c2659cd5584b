SELECT DISTINCT track_id, credit ->> '$.id' AS artist_id
FROM (
    SELECT doc ->> '$.id' AS track_id, unnest(json_extract(doc, '$.artists[*]')) AS credit
    FROM {document_files}
    WHERE feed = 'track_docs' AND ends_with(file_path, '.json') AND json_type(doc, '$.id') = 'VARCHAR'
)
WHERE track_id <> '' AND json_type(credit, '$.id') = 'VARCHAR' AND artist_id <> ''
