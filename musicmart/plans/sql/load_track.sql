SELECT row_number() OVER (ORDER BY track_id, album_id, name, duration_ms) AS id, * FROM {track}
