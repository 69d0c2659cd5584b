SELECT DISTINCT track_id, page_url, duration_ms, length,
       try_cast(duration_ms - 1000 * length::HUGEINT AS BIGINT) AS gap_ms
FROM {track} JOIN {information} USING (track_id)
WHERE abs(duration_ms - 1000 * length::HUGEINT) > 10000
