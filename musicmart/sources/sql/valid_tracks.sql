SELECT * EXCLUDE (doc),
       doc ->> '$.id' AS track_id,
       doc ->> '$.album.id' AS album_id,
       doc ->> '$.name' AS name,
       try_cast(regexp_extract(doc ->> '$.duration_ms', '^-?[0-9]+$') AS BIGINT) AS duration_ms
FROM {catalog_objects}
WHERE kind = 'tracks'
  AND json_type(doc, '$.id') = 'VARCHAR' AND track_id <> ''
  AND json_type(doc, '$.album.id') = 'VARCHAR' AND album_id <> ''
  AND json_type(doc, '$.name') = 'VARCHAR' AND name <> ''
  AND duration_ms IS NOT NULL
