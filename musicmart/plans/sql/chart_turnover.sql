WITH entries AS (
    SELECT DISTINCT region, chart_date, track_id, min(chart_date) OVER (PARTITION BY region, track_id) AS debut_date
    FROM {track_chart}
),
charts AS (
    SELECT region, chart_date, list(track_id) AS listed, count(*) FILTER (chart_date = debut_date) AS debuts,
           lag(chart_date) OVER by_date AS previous_date, coalesce(lag(list(track_id)) OVER by_date, []) AS previous
    FROM entries
    GROUP BY region, chart_date
    WINDOW by_date AS (PARTITION BY region ORDER BY chart_date)
)
SELECT region, chart_date, previous_date, len(list_intersect(listed, previous)) AS stayed, debuts,
       len(listed) - stayed - debuts AS reentries, len(previous) - stayed AS dropped
FROM charts
