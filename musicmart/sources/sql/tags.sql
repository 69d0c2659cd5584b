SELECT DISTINCT track_id, genre ->> '$' AS tag
FROM (
    SELECT stem AS track_id, unnest(list_append(json_extract(doc, '$.genres[*]'), doc -> '$.genres')) AS genre
    FROM {document_files}
    WHERE feed = 'info_docs' AND stem IS NOT NULL
)
WHERE json_type(genre) = 'VARCHAR' AND tag <> ''
