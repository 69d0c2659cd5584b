SELECT * EXCLUDE (doc),
       doc ->> '$.id' AS album_id,
       doc ->> '$.name' AS name,
       try_cast(regexp_extract(doc ->> '$.total_tracks', '^-?[0-9]+$') AS INT) AS total_tracks,
       doc ->> '$.album_type' AS album_type,
       try_cast(left(regexp_extract(doc ->> '$.release_date', '^\d{4}(-\d\d){0,2}$') || '-01-01', 10) AS DATE)
           AS release_date,
       doc ->> '$.release_date_precision' AS release_date_precision
FROM {catalog_objects}
WHERE kind = 'albums'
  AND json_type(doc, '$.id') = 'VARCHAR' AND album_id <> ''
  AND json_type(doc, '$.name') = 'VARCHAR' AND name <> ''
  AND json_type(doc, '$.album_type') = 'VARCHAR' AND album_type <> ''
  AND json_type(doc, '$.release_date_precision') = 'VARCHAR' AND release_date_precision <> ''
  AND total_tracks IS NOT NULL
  AND release_date >= DATE '0001-01-01'
