-- uses: catalog_plays
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(plays - avg_plays, 9) DESC, song_id) AS gap_rank
FROM (
    SELECT user_id, song_id, song_title, count(*) AS plays, avg(count(*)) OVER (PARTITION BY song_id) AS avg_plays
    FROM catalog_plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id, song_title
)
WHERE plays > avg_plays
