SELECT tag, sum(stream_count)::BIGINT AS tag_streams, tag_streams / nullif(sum(tag_streams) OVER (), 0) AS share
FROM {track_chart} JOIN {tags} USING (track_id)
GROUP BY tag
