SELECT DISTINCT track_id, t.name AS track, a.name AS artist
FROM {track} t JOIN {track_artist} USING (track_id) JOIN {artist} a USING (artist_id)
