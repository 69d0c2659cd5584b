SELECT row_number() OVER (ORDER BY streams DESC, track_id)::INT AS place,
       track_id,
       (SELECT min(name) FROM {track} t WHERE t.track_id = s.track_id) AS track_name,
       streams AS total_streams
FROM {track_streams} s
QUALIFY place <= 10
