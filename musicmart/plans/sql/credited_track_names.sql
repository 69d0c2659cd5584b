SELECT DISTINCT track FROM {track_artist_credits}
