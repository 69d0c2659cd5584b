WITH daily AS (
    FROM {valid_tracks}
    WHERE is_stored
    QUALIFY row_number() OVER (PARTITION BY track_id, run_date ORDER BY file_path DESC) = 1
),
changes AS (
    FROM daily
    QUALIFY (album_id, name, duration_ms)
        IS DISTINCT FROM lag((album_id, name, duration_ms)) OVER (PARTITION BY track_id ORDER BY run_date)
)
SELECT track_id, (row_number() OVER by_date)::INT AS version_no, album_id, name, duration_ms,
       run_date AS valid_from, lead(run_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY track_id ORDER BY run_date)
