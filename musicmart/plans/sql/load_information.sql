SELECT row_number() OVER in_order AS id, *
FROM {information}
WINDOW in_order AS (
    ORDER BY track_id, listeners NULLS FIRST, length NULLS FIRST, page_url, introduction NULLS FIRST
)
