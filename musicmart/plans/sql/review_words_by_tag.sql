WITH used AS (
    SELECT track_id, unnest(list_distinct(regexp_extract_all(lower(review), '\pL+'))) AS word FROM {reviews}
),
by_tag_and_word AS (SELECT tag, word, count(*) AS review_count FROM used JOIN {tags} USING (track_id) GROUP BY ALL),
by_tag AS (SELECT tag, count(*) AS of_tag FROM {reviews} JOIN {tags} USING (track_id) GROUP BY ALL),
by_word AS (SELECT word, count(*) / (SELECT count(*) FROM {reviews}) AS fraction FROM used GROUP BY word)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY review_count DESC, word)::INT AS place, word, review_count,
       review_count / of_tag / fraction AS lift
FROM by_tag_and_word JOIN by_tag USING (tag) JOIN by_word USING (word)
QUALIFY place <= 20
