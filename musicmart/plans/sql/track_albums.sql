SELECT track_id, min(album_id) AS album_id FROM {track} GROUP BY ALL
