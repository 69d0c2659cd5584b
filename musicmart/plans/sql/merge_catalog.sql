WITH versions AS (
    SELECT *, track_id AS entity_id, json_array(album_id, name, duration_ms)::VARCHAR AS content FROM {valid_tracks}
    UNION ALL BY NAME
    SELECT *, album_id AS entity_id,
           json_array(name, total_tracks, album_type, release_date, release_date_precision)::VARCHAR AS content
    FROM {valid_albums}
    UNION ALL BY NAME
    SELECT *, artist_id AS entity_id, json_array(name, type)::VARCHAR AS content FROM {valid_artists}
),
latest AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY kind, entity_id, is_stored
        ORDER BY run_date DESC, file_path DESC, fetched_at DESC, response_id DESC, place DESC
    ) = 1
)
SELECT kind, entity_id,
       CASE WHEN kept.content IS NULL THEN 'inserted'
            WHEN fresh.content IS NULL THEN 'kept'
            WHEN kept.content = fresh.content THEN 'unchanged'
            ELSE 'updated' END AS action,
       coalesce(fresh.name, kept.name) AS name
FROM (FROM latest WHERE is_stored) kept FULL JOIN (FROM latest WHERE NOT is_stored) fresh USING (kind, entity_id)
