SELECT chart_date,
       row_number() OVER (PARTITION BY chart_date ORDER BY places_gained DESC, now_rank, region, track_id)::INT
           AS place,
       * EXCLUDE (chart_date)
FROM (
    SELECT DISTINCT chart_date, region, track_id, previous_rank, now_rank, previous_rank - now_rank AS places_gained
    FROM {track_chart}
    WHERE now_rank >= 1 AND previous_rank > now_rank
)
QUALIFY place <= 10
