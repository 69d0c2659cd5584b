WITH linked AS (SELECT artist_id, count(*) AS n FROM {track_artist} GROUP BY ALL),
charted AS (
    SELECT artist_id, sum(stream_count) AS streams, count(DISTINCT region) AS regions, min(now_rank) AS best_rank
    FROM {track_artist} JOIN {track_chart} USING (track_id)
    GROUP BY ALL
),
heard AS (
    SELECT artist_id, sum(most) AS n
    FROM {track_artist} JOIN (SELECT track_id, max(listeners) AS most FROM {information} GROUP BY ALL) USING (track_id)
    GROUP BY ALL
),
reviewed AS (SELECT artist_id, count(*) AS n FROM {track_artist} JOIN {reviews} USING (track_id) GROUP BY ALL)
SELECT artist_id, artist_name, coalesce(linked.n, 0) AS track_count, coalesce(streams, 0)::BIGINT AS total_streams,
       coalesce(regions, 0) AS region_count, best_rank, coalesce(heard.n, 0)::BIGINT AS listeners,
       coalesce(reviewed.n, 0) AS review_count
FROM (SELECT artist_id, min(name) AS artist_name FROM {artist} GROUP BY ALL)
LEFT JOIN linked USING (artist_id)
LEFT JOIN charted USING (artist_id)
LEFT JOIN heard USING (artist_id)
LEFT JOIN reviewed USING (artist_id)
