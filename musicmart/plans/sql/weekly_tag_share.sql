WITH shares AS (
    SELECT *, tag_streams / nullif(sum(tag_streams) OVER (PARTITION BY week_start), 0) AS share
    FROM (
        SELECT date_trunc('week', chart_date)::DATE AS week_start, tag, sum(stream_count)::BIGINT AS tag_streams
        FROM {track_chart} JOIN {tags} USING (track_id)
        GROUP BY ALL
    )
)
SELECT w.*, p.share AS previous_share
FROM shares w LEFT JOIN shares p ON p.tag = w.tag AND p.week_start + 7 = w.week_start
