WITH accepted AS (
    SELECT *, track_id AS entity_id FROM {valid_tracks}
    UNION ALL BY NAME SELECT *, album_id AS entity_id FROM {valid_albums}
    UNION ALL BY NAME SELECT *, artist_id AS entity_id FROM {valid_artists}
),
broken AS (
    SELECT replace(feed, '_docs', 's') AS kind, stem AS entity_id
    FROM {document_files}
    WHERE feed IN ('track_docs', 'album_docs', 'artist_docs') AND stem IS NOT NULL
    EXCEPT SELECT kind, regexp_extract(file_path, '([^/]+)\.json$', 1) FROM accepted WHERE is_stored
),
answers AS (
    FROM accepted WHERE NOT is_stored
    QUALIFY row_number() OVER (PARTITION BY kind, entity_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT kind, entity_id, if(response_id IS NULL, 'open', 'repaired') AS status, response_id, name
FROM broken LEFT JOIN answers USING (kind, entity_id)
