SELECT track_id,
       row_number() OVER (
           PARTITION BY track_id ORDER BY likes DESC NULLS LAST, review_date DESC NULLS LAST, review
       )::INT AS place,
       review, review_date, likes
FROM {reviews}
QUALIFY place <= 3
