WITH used AS (
    SELECT 'track_chart' AS child_table, 'track' AS parent_table, track_id AS id FROM {track_chart}
    UNION ALL SELECT 'track_artist', 'track', track_id FROM {track_artist}
    UNION ALL SELECT 'information', 'track', track_id FROM {information}
    UNION ALL SELECT 'tags', 'track', track_id FROM {tags}
    UNION ALL SELECT 'reviews', 'track', track_id FROM {reviews}
    UNION ALL SELECT 'track', 'album', album_id FROM {track}
    UNION ALL SELECT 'track_artist', 'artist', artist_id FROM {track_artist}
),
present AS (
    SELECT 'track' AS parent_table, track_id AS id FROM {track}
    UNION SELECT 'album', album_id FROM {album}
    UNION SELECT 'artist', artist_id FROM {artist}
)
SELECT child_table, parent_table, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN present USING (parent_table, id)
GROUP BY ALL
