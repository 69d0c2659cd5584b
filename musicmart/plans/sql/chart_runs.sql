WITH islands AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY region ORDER BY chart_date)
               - dense_rank() OVER (PARTITION BY region, track_id ORDER BY chart_date) AS days_missed
    FROM {track_chart}
)
SELECT region, track_id,
       row_number() OVER (PARTITION BY region, track_id ORDER BY days_missed)::INT AS run_no,
       min(chart_date) AS start_date, max(chart_date) AS end_date, count(DISTINCT chart_date) AS chart_days,
       min(now_rank) AS best_rank, sum(stream_count)::BIGINT AS streams
FROM islands
GROUP BY region, track_id, days_missed
