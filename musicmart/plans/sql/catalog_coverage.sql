SELECT chart_date, sum(stream_count)::BIGINT AS total_streams,
       sum(if(is_named, stream_count, 0)) / nullif(total_streams, 0) AS named_share,
       sum(if(is_credited, stream_count, 0)) / nullif(total_streams, 0) AS credited_share,
       sum(if(is_tagged, stream_count, 0)) / nullif(total_streams, 0) AS tagged_share
FROM (
    SELECT *,
           track_id IN (SELECT track_id FROM {track}) AS is_named,
           track_id IN (SELECT track_id FROM {track_artist}) AS is_credited,
           track_id IN (SELECT track_id FROM {tags}) AS is_tagged
    FROM {track_chart}
)
GROUP BY chart_date
