SELECT DISTINCT track_id, album_id, name, duration_ms FROM {valid_tracks} WHERE is_stored
