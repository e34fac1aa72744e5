-- uses: catalog_plays
SELECT user_id, artist_id, artist AS artist_name, min(event_at) AS first_played_at, count(*) AS plays
FROM catalog_plays ANTI JOIN (FROM catalog_plays WHERE year(event_at) < 2024) USING (user_id, artist_id)
WHERE year(event_at) = 2024 AND user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
