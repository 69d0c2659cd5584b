SELECT DISTINCT track_id, review,
       try_strptime(date_text, '%Y-%m-%d %H:%M') AS review_date,
       try_cast(regexp_extract(likes_text, '^-?[0-9]+$') AS BIGINT) AS likes
FROM {listed_reviews}
WHERE review IS NOT NULL
  AND (date_text IS NULL OR date_text >= '0001' AND strftime(review_date, '%Y-%m-%d %H:%M') = date_text)
  AND (likes_text IS NULL OR likes IS NOT NULL)
