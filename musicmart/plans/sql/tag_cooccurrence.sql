WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS tracks FROM {tags})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_tracks, count(*) / (a.tracks + b.tracks - count(*)) AS overlap
FROM counted a JOIN counted b ON a.track_id = b.track_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tracks, b.tracks
