-- Every chart line with the reason to skip it, null for an accepted line.
SELECT *,
       CASE WHEN NOT is_csv THEN 'not_csv'
            WHEN chart_date IS NULL THEN 'chart_date'
            WHEN region IS NULL THEN 'region'
            WHEN track_id IS NULL THEN 'track_id'
            WHEN now_rank IS NULL THEN 'now_rank'
            WHEN peak_rank IS NULL THEN 'peak_rank'
            WHEN previous_rank IS NULL THEN 'previous_rank'
            WHEN total_days_on_chart IS NULL THEN 'total_days_on_chart'
            WHEN stream_count IS NULL THEN 'stream_count' END AS reason
FROM {chart_lines}
