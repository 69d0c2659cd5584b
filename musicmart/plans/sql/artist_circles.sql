WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS partner FROM {track_artist} a JOIN {track_artist} b USING (track_id)
),
reached (circle_id, artist_id) AS (
    SELECT artist_id, artist_id FROM links GROUP BY artist_id HAVING artist_id = min(partner)
    UNION
    SELECT circle_id, partner FROM reached JOIN links USING (artist_id) WHERE partner > circle_id
)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT artist_id, min(circle_id) AS circle_id FROM reached GROUP BY ALL)
