SELECT track_id, chart_date, sum(stream_count)::BIGINT AS streams FROM {track_chart} GROUP BY ALL
