WITH members AS (
    SELECT region, track_id, count(*) OVER (PARTITION BY region) AS size FROM {track_chart} GROUP BY region, track_id
)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_tracks,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.track_id = b.track_id AND a.region < b.region
GROUP BY a.region, b.region, a.size, b.size
HAVING similarity >= 0.5
