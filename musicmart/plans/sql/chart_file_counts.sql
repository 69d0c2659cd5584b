SELECT file_path,
       count(*) AS rows_read,
       count(DISTINCT line_no) AS distinct_lines,
       count(DISTINCT line_no) FILTER (reason IS NULL) AS accepted_lines,
       (max(landed_at)::DATE - min(chart_date))::INT AS delay_days
FROM {judged_chart_lines}
GROUP BY ALL
