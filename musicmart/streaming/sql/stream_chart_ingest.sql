SELECT * FROM {track_chart}
