WITH new_tracks AS (SELECT document FROM {new_catalog_documents} WHERE kind = 'tracks'),
named AS (
    SELECT 'albums' AS kind, document -> '$.album.id' AS id FROM new_tracks
    UNION ALL SELECT 'artists', unnest(json_extract(document, '$.artists[*].id')) FROM new_tracks
),
wanted AS (
    SELECT kind, id ->> '$' AS entity_id FROM named WHERE json_type(id) = 'VARCHAR' AND entity_id <> ''
    EXCEPT SELECT replace(feed, '_docs', 's'), stem FROM {document_files}
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS n,
           ceil(count(*) OVER (PARTITION BY kind) / 3)::BIGINT AS per_slice
    FROM wanted
)
SELECT kind, (n // per_slice)::INT AS slice_no, n % per_slice // 20 AS batch_no,
       string_agg(entity_id, ',' ORDER BY n) AS ids, count(*)::INT AS id_count
FROM placed
GROUP BY ALL
