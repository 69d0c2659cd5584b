WITH catalog AS (
    SELECT DISTINCT feed, file_path, run_date, doc, doc ->> '$.id' AS id
    FROM {document_files}
    WHERE feed IN ('track_docs', 'album_docs', 'artist_docs')
      AND ends_with(file_path, '.json') AND json_type(doc, '$.id') = 'VARCHAR' AND id <> ''
),
records AS (
    SELECT replace(feed, '_docs', '') AS table_name, run_date, id FROM catalog
    UNION ALL
    SELECT 'track_artist', run_date, id
    FROM (SELECT *, unnest(json_type(doc, '$.artists[*]')) AS shape FROM catalog WHERE feed = 'track_docs')
    WHERE shape = 'OBJECT'
    UNION ALL
    SELECT 'track_chart', chart_date, track_id FROM {chart_snapshot}
)
SELECT table_name, run_date, count(*) AS record_count, count(DISTINCT id) AS entity_count FROM records GROUP BY ALL
