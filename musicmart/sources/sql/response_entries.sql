-- The elements of the list that each well-formed response holds under its kind.
SELECT kind, fetched_at, response_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS doc
FROM (
    SELECT *, json_extract(json_extract(CASE WHEN json_valid(body) THEN body END, '$.' || kind), '$[*]') AS entries
    FROM api_responses
    WHERE kind IN ('tracks', 'albums', 'artists')
)
