SELECT album_id, album_name, release_date,
       count(track_id) AS charted_tracks,
       coalesce(sum(streams), 0)::BIGINT AS total_streams,
       first(track_id ORDER BY streams DESC, track_id) AS top_track_id,
       max(streams) / nullif(sum(streams), 0) AS top_track_share
FROM (SELECT album_id, min(name) AS album_name, min(release_date) AS release_date FROM {album} GROUP BY ALL)
LEFT JOIN (FROM {track_albums} JOIN {track_streams} USING (track_id)) USING (album_id)
GROUP BY ALL
