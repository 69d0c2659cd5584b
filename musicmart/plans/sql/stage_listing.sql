SELECT file_path,
       pieces[2] AS table_name,
       CASE WHEN pieces[3] >= '0001' THEN try_cast(regexp_extract(pieces[3], '^\d{4}-\d\d-\d\d$') AS DATE) END
           AS run_date,
       strlen(body) AS size_bytes,
       uploaded_at
FROM (SELECT *, string_split(file_path, '/') AS pieces FROM stage_files)
