WITH tracks AS (
    SELECT document AS doc FROM {new_catalog_documents} WHERE kind = 'tracks'
    UNION ALL SELECT doc FROM {document_files} WHERE feed = 'track_docs' AND ends_with(file_path, '.json')
),
named AS (
    SELECT 'albums' AS kind, doc -> '$.album.id' AS id, doc -> '$.id' AS track FROM tracks
    UNION ALL SELECT 'artists', unnest(json_extract(doc, '$.artists[*].id')), doc -> '$.id' FROM tracks
),
counted AS (
    SELECT kind, id ->> '$' AS entity_id, count(DISTINCT track ->> '$') AS track_count
    FROM named
    WHERE json_type(id) = 'VARCHAR' AND entity_id <> '' AND json_type(track) = 'VARCHAR' AND (track ->> '$') <> ''
    GROUP BY ALL
),
answered AS (
    SELECT kind, entity_id FROM {new_catalog_documents}
    UNION SELECT replace(feed, '_docs', 's'), stem FROM {document_files}
)
SELECT kind, entity_id, 'https://api.example/v1/' || kind || '/' || entity_id || '?market=US' AS url, track_count
FROM counted ANTI JOIN answered USING (kind, entity_id)
