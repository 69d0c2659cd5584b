-- The unchecked objects in each track's latest review list.
SELECT track_id, run_date,
       CASE WHEN json_type(item, '$.review') = 'VARCHAR' THEN nullif(item ->> '$.review', '') END AS review,
       nullif(item ->> '$.review', '') AS review_text,
       nullif(item ->> '$.date', '') AS date_text,
       nullif(item ->> '$.likes', '') AS likes_text
FROM (
    SELECT track_id, run_date, unnest(json_extract(items, '$[*]')) AS item
    FROM (
        FROM {review_lists} QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_date DESC, file_path DESC) = 1
    )
)
WHERE json_type(item) = 'OBJECT'
