-- uses: catalog_plays
WITH played AS (FROM catalog_plays WHERE year(event_at) = 2024 AND user_id IS NOT NULL),
items(user_id, chart, item_id, item_name, plays) AS (
    SELECT user_id, 'song', listed_song_id, song_title, count(*) FROM played GROUP BY ALL
    UNION ALL SELECT user_id, 'artist', artist_id, artist, count(*) FROM played GROUP BY ALL
)
SELECT user_id, chart,
    (row_number() OVER (PARTITION BY user_id, chart ORDER BY plays DESC, item_name NULLS LAST, item_id))::INT
        AS chart_rank,
    item_id, item_name, plays
FROM items WHERE item_id IS NOT NULL QUALIFY chart_rank <= 20
