SELECT row_number() OVER (ORDER BY track_id, tag) AS id, * FROM {tags}
