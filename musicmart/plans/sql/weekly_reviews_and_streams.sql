WITH played AS (
    SELECT track_id, date_trunc('week', chart_date)::DATE AS week_start, sum(stream_count) AS plays
    FROM {track_chart}
    GROUP BY ALL
),
reviewed AS (
    SELECT track_id, date_trunc('week', review_date)::DATE AS week_start, count(*) AS written, sum(likes) AS liked
    FROM {reviews}
    WHERE review_date IS NOT NULL
    GROUP BY ALL
)
SELECT track_id, week_start, coalesce(plays, 0)::BIGINT AS streams, coalesce(written, 0) AS review_count,
       coalesce(liked, 0)::BIGINT AS likes
FROM played FULL JOIN reviewed USING (track_id, week_start)
