SELECT file_path, run_date,
       stem AS track_id,
       try_cast(regexp_extract(doc ->> '$.listeners', '^-?[0-9]+$') AS BIGINT) AS listeners,
       try_cast(regexp_extract(doc ->> '$.length', '^-?[0-9]+$') AS BIGINT) AS length,
       doc ->> '$.page_url' AS page_url,
       nullif(doc ->> '$.introduction', '') AS introduction
FROM {document_files}
WHERE feed = 'info_docs' AND stem IS NOT NULL
  AND json_type(doc, '$.page_url') = 'VARCHAR' AND page_url <> ''
  AND (listeners IS NOT NULL OR coalesce(doc ->> '$.listeners', '') = '')
  AND (length IS NOT NULL OR coalesce(doc ->> '$.length', '') = '')
