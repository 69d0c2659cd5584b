-- Every raw chart line with its typed values, null where a value is missing or invalid.
SELECT file_path, line_no, landed_at,
       ends_with(file_path, '.csv') AS is_csv,
       nullif(string_split(uri, ':')[-1], '') AS track_id,
       nullif(track_name, '') AS track_name,
       try_cast(regexp_extract(chart_rank, '^-?[0-9]+$') AS INT) AS now_rank,
       try_cast(regexp_extract(peak_rank, '^-?[0-9]+$') AS INT) AS peak_rank,
       try_cast(regexp_extract(previous_rank, '^-?[0-9]+$') AS INT) AS previous_rank,
       try_cast(regexp_extract(days_on_chart, '^-?[0-9]+$') AS INT) AS total_days_on_chart,
       try_cast(regexp_extract(streams, '^-?[0-9]+$') AS BIGINT) AS stream_count,
       nullif(string_split(string_split(file_path, '/')[-1], '-')[2], '') AS region,
       CASE WHEN folder >= '0001' THEN try_cast(regexp_extract(folder, '^\d{4}-\d\d-\d\d$') AS DATE) END AS chart_date
FROM (SELECT *, string_split(file_path, '/')[-2] AS folder FROM chart_rows)
