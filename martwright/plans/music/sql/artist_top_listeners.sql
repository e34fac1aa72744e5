-- uses: catalog_plays
SELECT artist_id, user_id, count(*) AS plays, count(*) OVER (PARTITION BY artist_id) AS listeners,
    row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, user_id) AS listener_rank,
    100 * listener_rank / listeners AS top_percent
FROM catalog_plays WHERE year(event_at) = 2024 AND user_id IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist_id, user_id
