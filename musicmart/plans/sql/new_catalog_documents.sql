-- The latest response entry of every track, album and artist that has no stored document.
SELECT kind, entity_id, 'downloads/api/' || kind || '/' || entity_id || '.json' AS object_key,
       response_id, doc ->> '$.name' AS name, doc AS document
FROM (SELECT *, doc ->> '$.id' AS entity_id FROM {response_entries} WHERE json_type(doc, '$.id') = 'VARCHAR') entries
WHERE entity_id <> ''
  AND NOT EXISTS (FROM {document_files} WHERE replace(feed, '_docs', 's') = entries.kind AND stem = entries.entity_id)
QUALIFY row_number() OVER (PARTITION BY kind, entity_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
