SELECT track_id, track_name, now_rank, peak_rank, previous_rank, total_days_on_chart, stream_count, region, chart_date
FROM {chart_lines}
WHERE is_csv AND region IS NOT NULL AND chart_date IS NOT NULL
