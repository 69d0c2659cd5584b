SELECT DISTINCT track_id FROM {track_artist_credits}
