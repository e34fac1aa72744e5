-- uses: catalog_plays
WITH items(chart, item_id, item_name, item_count) AS (
    SELECT 'song', listed_song_id, song_title, count(*) FROM catalog_plays WHERE year(event_at) = 2024 GROUP BY ALL
    UNION ALL SELECT 'artist', artist_id, artist, count(*) FROM catalog_plays WHERE year(event_at) = 2024 GROUP BY ALL
    UNION ALL SELECT 'releases', artist_id, min(artist_name),
        count(DISTINCT album_id) FILTER (year(release_date) = 2024)
        FROM song_catalog GROUP BY artist_id HAVING bool_or(year(release_date) = 2024)
)
SELECT chart,
    (row_number() OVER (PARTITION BY chart ORDER BY item_count DESC, item_name NULLS LAST, item_id))::INT AS chart_rank,
    item_id, item_name, item_count
FROM items WHERE item_id IS NOT NULL QUALIFY chart = 'releases' OR chart_rank <= 20
