SELECT feed, stem AS entity_id,
       regexp_replace(min(file_path), '^.*?downloads/', 'downloads/') AS object_key,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(DISTINCT run_date) AS run_count
FROM {document_files}
WHERE stem IS NOT NULL
GROUP BY ALL
