WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY region, chart_date, now_rank) AS holders FROM {track_chart}
)
SELECT region, chart_date, count(*) AS row_count,
       greatest(max(now_rank), 0) - count(DISTINCT now_rank) FILTER (now_rank > 0) AS missing_ranks,
       count(DISTINCT now_rank) FILTER (holders > 1) AS repeated_ranks
FROM ranked
GROUP BY ALL
HAVING missing_ranks + repeated_ranks > 0
