SELECT DISTINCT artist FROM {track_artist_credits}
