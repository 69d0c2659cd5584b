WITH lives AS (
    SELECT track_id, min(chart_date) AS first_date, max(chart_date) AS last_date,
           first(region ORDER BY chart_date, now_rank, region) AS first_region, count(DISTINCT region) AS region_count
    FROM {track_chart}
    GROUP BY ALL
),
peaks AS (
    SELECT track_id, first(chart_date ORDER BY streams DESC, chart_date) AS peak_date, max(streams) AS peak_streams
    FROM {daily_track_streams}
    GROUP BY ALL
),
later_days AS (
    SELECT *, unnest(generate_series(1, (SELECT max(last_date) FROM lives) - peak_date))::INT AS days_on FROM peaks
),
halved AS (
    SELECT l.track_id, min(days_on) AS days_to_half
    FROM later_days l
    LEFT JOIN {daily_track_streams} d ON d.track_id = l.track_id AND d.chart_date = l.peak_date + l.days_on
    WHERE 2 * coalesce(d.streams, 0) <= peak_streams
    GROUP BY ALL
)
FROM lives JOIN peaks USING (track_id) LEFT JOIN halved USING (track_id)
