-- Every play once, with its catalog row if the song has one and with the artist's smallest name.
SELECT event_id, user_id, event_at, song_id, songs.song_id AS listed_song_id, songs.* EXCLUDE (song_id)
FROM (SELECT DISTINCT event_id, user_id, event_at, song_id FROM app_events WHERE event_type = 'play')
LEFT JOIN (SELECT *, min(artist_name) OVER (PARTITION BY artist_id) AS artist FROM song_catalog) songs USING (song_id)
