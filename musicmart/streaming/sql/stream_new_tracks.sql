SELECT track_id, min(landed_at) AS first_landed_at, min(chart_date) AS first_chart_date
FROM {chart_lines} ANTI JOIN {document_files} ON feed = 'track_docs' AND stem = track_id
WHERE is_csv AND track_id IS NOT NULL AND region IS NOT NULL AND chart_date IS NOT NULL
GROUP BY ALL
