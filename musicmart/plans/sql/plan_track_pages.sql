SELECT track_id, artist, track,
       'https://pages.example/music/' || replace(url_encode(artist || '/_/' || track), '%2F', '/') AS page_url,
       page_url || '/+wiki' AS wiki_url,
       page_url || '/+shoutbox?sort=newest&page=' AS review_url
FROM {track_artist_credits}
WHERE track_id IN (SELECT track_id FROM {track_chart})
  AND track_id NOT IN (SELECT stem FROM {document_files} WHERE feed = 'info_docs' AND stem IS NOT NULL)
  AND track_id NOT IN (SELECT track_id FROM fetched_pages)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY artist, track) = 1
