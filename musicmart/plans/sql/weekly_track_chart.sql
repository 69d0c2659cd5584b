WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY streams DESC, track_id) AS now_rank
    FROM (
        SELECT date_trunc('week', chart_date)::DATE AS week_start, track_id, sum(stream_count)::BIGINT AS streams
        FROM {track_chart}
        GROUP BY ALL
    )
)
SELECT w.*,
       coalesce(max(e.now_rank) FILTER (e.week_start = w.week_start - 7), -1) AS previous_rank,
       min(e.now_rank) AS peak_rank,
       count(*) AS weeks_on_chart
FROM ranked w JOIN ranked e ON e.track_id = w.track_id AND e.week_start <= w.week_start
GROUP BY ALL
