SELECT row_number() OVER (ORDER BY artist_id, name, type) AS id, * FROM {artist}
