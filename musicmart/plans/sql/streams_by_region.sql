SELECT region, sum(stream_count)::BIGINT AS total_streams FROM {track_chart} GROUP BY ALL
