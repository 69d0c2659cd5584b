SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY total_streams DESC, track_id)::INT AS place,
       track_id,
       (SELECT min(name) FROM {track} t WHERE t.track_id = s.track_id) AS track_name,
       total_streams,
       total_streams / nullif(sum(total_streams) OVER (PARTITION BY region), 0) AS share
FROM (SELECT region, track_id, sum(stream_count)::BIGINT AS total_streams FROM {track_chart} GROUP BY ALL) s
QUALIFY place <= 10
