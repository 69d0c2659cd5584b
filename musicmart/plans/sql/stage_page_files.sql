WITH scraped AS (
    SELECT DISTINCT file_path, run_date, stem AS track_id, doc
    FROM {document_files}
    WHERE feed = 'info_docs' AND stem IS NOT NULL AND doc IS NOT NULL
),
tagged AS (
    SELECT DISTINCT file_path, run_date, track_id, genre ->> '$' AS tag
    FROM (SELECT *, unnest(list_append(json_extract(doc, '$.genres[*]'), doc -> '$.genres')) AS genre FROM scraped)
    WHERE json_type(genre) = 'VARCHAR' AND tag <> ''
),
records AS (
    SELECT 'information' AS table_name, run_date, track_id FROM scraped
    UNION ALL SELECT 'tags', run_date, track_id FROM tagged
    UNION ALL SELECT 'reviews', run_date, track_id FROM (SELECT DISTINCT * FROM {listed_reviews})
)
SELECT table_name, run_date, count(*) AS record_count, count(DISTINCT track_id) AS track_count FROM records GROUP BY ALL
