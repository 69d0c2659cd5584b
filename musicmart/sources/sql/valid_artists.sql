SELECT * EXCLUDE (doc), doc ->> '$.id' AS artist_id, doc ->> '$.name' AS name, doc ->> '$.type' AS type
FROM {catalog_objects}
WHERE kind = 'artists'
  AND json_type(doc, '$.id') = 'VARCHAR' AND artist_id <> ''
  AND json_type(doc, '$.name') = 'VARCHAR' AND name <> ''
  AND json_type(doc, '$.type') = 'VARCHAR' AND type <> ''
