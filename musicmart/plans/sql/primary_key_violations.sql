SELECT *, count(*) AS row_count
FROM (
    SELECT 'track' AS table_name, track_id AS key_1, '' AS key_2 FROM {track}
    UNION ALL SELECT 'album', album_id, '' FROM {album}
    UNION ALL SELECT 'artist', artist_id, '' FROM {artist}
    UNION ALL SELECT 'track_artist', track_id, artist_id FROM {track_artist}
    UNION ALL SELECT 'information', track_id, page_url FROM {information}
    UNION ALL SELECT 'tags', track_id, tag FROM {tags}
)
GROUP BY ALL
HAVING row_count > 1
