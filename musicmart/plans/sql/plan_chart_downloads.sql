WITH days AS (
    SELECT unnest(generate_series(min(chart_date), max(chart_date) + 1, INTERVAL 1 DAY))::DATE AS chart_date,
           max(chart_date) + 1 AS next_run
    FROM {track_chart}
),
wanted AS (
    SELECT chart_date, next_run, unnest((SELECT list(DISTINCT region_code) FROM chart_regions)) AS region FROM days
)
SELECT region, chart_date,
       'https://charts.example/charts/view/regional-' || region || '-daily/' || chart_date AS url,
       chart_date = next_run AS is_next_run
FROM wanted ANTI JOIN {track_chart} USING (region, chart_date)
