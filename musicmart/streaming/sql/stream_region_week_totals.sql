SELECT region, date_trunc('week', chart_date)::DATE AS week_start, sum(stream_count)::BIGINT AS total_streams,
       count(*) AS entry_count
FROM {track_chart}
GROUP BY ALL
