SELECT 'https://pages.example/music/' || replace(artist || '/_/' || track, ' ', '+') || '/+shoutbox?sort=newest&page='
           AS review_url,
       track_id, max_review_date
FROM {credits_with_latest_review}
QUALIFY row_number() OVER (PARTITION BY review_url ORDER BY track_id DESC) = 1
