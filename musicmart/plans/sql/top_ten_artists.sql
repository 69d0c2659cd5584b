SELECT row_number() OVER (ORDER BY total_streams DESC, artist_id)::INT AS place,
       artist_id,
       (SELECT min(name) FROM {artist} a WHERE a.artist_id = s.artist_id) AS artist_name,
       total_streams
FROM {stream_artist_totals} s
QUALIFY place <= 10
