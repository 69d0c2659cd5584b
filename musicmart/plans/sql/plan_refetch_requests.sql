WITH broken AS (
    SELECT replace(feed, '_docs', 's') AS kind, stem AS entity_id
    FROM {document_files}
    WHERE feed IN ('track_docs', 'album_docs', 'artist_docs') AND stem IS NOT NULL
    EXCEPT SELECT 'tracks', track_id FROM {track}
    EXCEPT SELECT 'albums', album_id FROM {album}
    EXCEPT SELECT 'artists', artist_id FROM {artist}
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS n,
           ceil(count(*) OVER (PARTITION BY kind) / 3)::BIGINT AS per_slice
    FROM broken
)
SELECT kind, (n // per_slice)::INT AS slice_no, n % per_slice // 20 AS batch_no,
       string_agg(entity_id, ',' ORDER BY n) AS ids, count(*)::INT AS id_count
FROM placed
GROUP BY ALL
