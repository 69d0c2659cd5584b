WITH monthly AS (
    SELECT date_trunc('month', chart_date) AS first_day, artist_id, sum(stream_count)::BIGINT AS streams
    FROM {track_chart} JOIN {track_artist} USING (track_id)
    GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS chart_month,
       row_number() OVER (PARTITION BY m.first_day ORDER BY m.streams DESC, m.artist_id)::INT AS place,
       m.artist_id,
       (SELECT min(name) FROM {artist} a WHERE a.artist_id = m.artist_id) AS artist_name,
       m.streams AS total_streams,
       coalesce(p.streams, 0) AS previous_streams
FROM monthly m LEFT JOIN monthly p ON p.artist_id = m.artist_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
QUALIFY place <= 10
