SELECT * FROM {track_artist}
