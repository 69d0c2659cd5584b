SELECT DISTINCT album_id, name, total_tracks, album_type, release_date, release_date_precision
FROM {valid_albums}
WHERE is_stored
