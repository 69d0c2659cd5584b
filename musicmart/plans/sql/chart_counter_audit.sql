WITH single AS (FROM {track_chart} QUALIFY count(*) OVER (PARTITION BY region, track_id, chart_date) = 1)
FROM (
    SELECT b.region, b.track_id, b.chart_date,
           unnest(['previous_rank', 'peak_rank', 'total_days_on_chart']) AS counter,
           unnest([b.previous_rank, b.peak_rank, b.total_days_on_chart])::BIGINT AS reported,
           unnest([a.now_rank, least(a.peak_rank, b.now_rank), a.total_days_on_chart::BIGINT + 1]) AS expected
    FROM single a JOIN single b ON a.region = b.region AND a.track_id = b.track_id AND a.chart_date + 1 = b.chart_date
)
WHERE reported <> expected
