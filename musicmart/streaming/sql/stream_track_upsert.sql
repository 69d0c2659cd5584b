SELECT track_id, album_id, name, duration_ms, run_date
FROM {valid_tracks}
WHERE is_stored
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_date DESC, file_path DESC) = 1
