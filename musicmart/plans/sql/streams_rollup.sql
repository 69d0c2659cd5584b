SELECT grain, region, chart_month, sum(stream_count)::BIGINT AS total_streams, count(DISTINCT track_id) AS track_count
FROM (
    SELECT unnest(['region_month', 'region', 'month', 'total']) AS grain,
           unnest([region, region, 'ALL', 'ALL']) AS region,
           unnest([strftime(chart_date, '%Y-%m'), 'ALL', strftime(chart_date, '%Y-%m'), 'ALL']) AS chart_month,
           track_id, stream_count
    FROM {track_chart}
)
GROUP BY ALL
