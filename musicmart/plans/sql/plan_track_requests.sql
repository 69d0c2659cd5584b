WITH new_ids AS (
    SELECT track_id FROM {chart_snapshot} WHERE track_id IS NOT NULL
    EXCEPT SELECT stem FROM {document_files} WHERE feed = 'track_docs'
),
placed AS (
    SELECT track_id, row_number() OVER (ORDER BY track_id) - 1 AS n, ceil(count(*) OVER () / 3)::BIGINT AS per_slice
    FROM new_ids
)
SELECT (n // per_slice)::INT AS slice_no, n % per_slice // 20 AS batch_no,
       string_agg(track_id, ',' ORDER BY n) AS ids, count(*)::INT AS id_count
FROM placed
GROUP BY ALL
