SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_tracks,
       coalesce(sum(streams), 0)::BIGINT AS shared_streams
FROM {track_artist} a JOIN {track_artist} b USING (track_id) LEFT JOIN {track_streams} USING (track_id)
WHERE a.artist_id < b.artist_id
GROUP BY ALL
