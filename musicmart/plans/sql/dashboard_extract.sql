WITH entries AS (
    SELECT chart_date, region, track_id, min(now_rank) AS best_rank, sum(stream_count)::BIGINT AS streams
    FROM {track_chart}
    GROUP BY ALL
),
versions AS (FROM {track} QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY name, album_id) = 1)
SELECT e.*, v.name AS track_name, v.album_id,
       (SELECT min(release_date) FROM {album} a WHERE a.album_id = v.album_id) AS release_date,
       (SELECT max(listeners) FROM {information} i WHERE i.track_id = e.track_id) AS listeners,
       coalesce((SELECT list_sort(list(artist_id)) FROM {track_artist} c WHERE c.track_id = e.track_id), [])
           AS artist_ids,
       coalesce((SELECT list_sort(list(tag)) FROM {tags} g WHERE g.track_id = e.track_id), []) AS tags
FROM entries e LEFT JOIN versions v USING (track_id)
