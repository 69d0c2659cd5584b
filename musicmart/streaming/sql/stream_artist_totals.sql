SELECT artist_id, sum(stream_count)::BIGINT AS total_streams, max(chart_date) AS last_chart_date
FROM {track_chart} JOIN {track_artist} USING (track_id)
GROUP BY ALL
