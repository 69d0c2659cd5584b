-- The files of all five document feeds. doc is null unless the body is a JSON object.
SELECT *,
       nullif(regexp_extract(file_path, '([^/]+)\.json$', 1), '') AS stem,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body::JSON END AS doc
FROM (
    SELECT 'track_docs' AS feed, file_path, run_date, body FROM track_docs
    UNION ALL SELECT 'album_docs', file_path, run_date, body FROM album_docs
    UNION ALL SELECT 'artist_docs', file_path, run_date, body FROM artist_docs
    UNION ALL SELECT 'info_docs', file_path, run_date, body FROM info_docs
    UNION ALL SELECT 'review_docs', file_path, run_date, body FROM review_docs
)
