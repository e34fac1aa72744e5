-- uses: catalog_plays
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY event_at DESC, event_id DESC))::INT AS recency,
    event_id, event_at AS played_at, username, song_id, song_title, album_title, artist_name
FROM catalog_plays LEFT JOIN members USING (user_id)
WHERE year(event_at) = 2024 AND user_id IS NOT NULL QUALIFY recency <= 100
