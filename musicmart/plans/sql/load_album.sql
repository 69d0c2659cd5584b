SELECT row_number() OVER in_order AS id, *
FROM {album}
WINDOW in_order AS (
    ORDER BY album_id, name, total_tracks, album_type, release_date, release_date_precision
)
