SELECT * FROM {track_artist_credits} JOIN {latest_review_per_track} USING (track_id)
