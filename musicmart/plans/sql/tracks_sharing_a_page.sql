SELECT page_url, list(track_id ORDER BY track_id) AS track_ids, count(*) AS track_count,
       coalesce(sum(streams), 0)::BIGINT AS total_streams
FROM (SELECT DISTINCT page_url, track_id FROM {information}) LEFT JOIN {track_streams} USING (track_id)
GROUP BY ALL
HAVING track_count >= 2
