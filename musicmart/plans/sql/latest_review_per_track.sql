SELECT track_id, strftime(max(review_date), '%Y-%m-%d %H:%M') AS max_review_date FROM {reviews} GROUP BY ALL
