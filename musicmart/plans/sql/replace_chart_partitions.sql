SELECT DISTINCT track_id, now_rank, peak_rank, previous_rank, total_days_on_chart, stream_count, region, chart_date
FROM {judged_chart_lines}
WHERE reason IS NULL
QUALIFY file_path = first_value(file_path) OVER (
    PARTITION BY region, chart_date ORDER BY landed_at DESC, file_path DESC
)
