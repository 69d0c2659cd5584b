SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY tag_streams DESC, tag)::INT AS place,
       tag, tag_streams,
       tag_streams / nullif(sum(tag_streams) OVER (PARTITION BY region), 0) AS share,
       share / nullif(sum(tag_streams) OVER (PARTITION BY tag) / nullif(sum(tag_streams) OVER (), 0), 0) AS lift
FROM (
    SELECT region, tag, sum(stream_count)::BIGINT AS tag_streams
    FROM {track_chart} JOIN {tags} USING (track_id)
    GROUP BY ALL
)
QUALIFY place <= 5
