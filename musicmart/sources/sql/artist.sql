SELECT DISTINCT artist_id, name, type FROM {valid_artists} WHERE is_stored
