SELECT *, last_7_days / nullif(prior_7_days, 0) AS growth
FROM (
    SELECT d.*,
           sum(if(d.chart_date - e.chart_date < 7, e.streams, 0))::BIGINT AS last_7_days,
           sum(if(d.chart_date - e.chart_date >= 7, e.streams, 0))::BIGINT AS prior_7_days
    FROM {daily_track_streams} d
    JOIN {daily_track_streams} e ON e.track_id = d.track_id AND d.chart_date - e.chart_date BETWEEN 0 AND 13
    GROUP BY ALL
)
