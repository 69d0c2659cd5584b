WITH entries AS (
    SELECT region,
           min(chart_date) - min(min(chart_date)) OVER (PARTITION BY track_id) AS days_behind
    FROM {track_chart}
    GROUP BY region, track_id
    QUALIFY count(*) OVER (PARTITION BY track_id) > 1
        AND min(min(chart_date)) OVER (PARTITION BY track_id) > min(min(chart_date)) OVER ()
)
SELECT region, count(*) AS track_count, count(*) FILTER (days_behind = 0) AS times_first,
       avg(days_behind) AS mean_days_behind
FROM entries
GROUP BY ALL
