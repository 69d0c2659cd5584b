WITH releases AS (
    FROM {album}
    WHERE release_date_precision = 'day'
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY release_date, album_type) = 1
)
SELECT album_type, floor((chart_date - release_date) / 7)::INT AS age_weeks,
       sum(stream_count)::BIGINT AS total_streams, count(DISTINCT track_id) AS track_count,
       sum(stream_count) / count(DISTINCT track_id) AS streams_per_track
FROM {track_chart} JOIN {track_albums} USING (track_id) JOIN releases USING (album_id)
GROUP BY ALL
