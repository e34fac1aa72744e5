-- uses: catalog_plays, user_top_charts, user_new_artists
WITH totals AS (
    SELECT user_id, count(*) AS plays, list(month(event_at)) AS months,
        ifnull(sum(duration_seconds), 0)::BIGINT AS total_seconds, count(DISTINCT song_id) AS distinct_songs,
        max(event_at) AS last_played_at
    FROM catalog_plays WHERE year(event_at) = 2024 AND user_id IS NOT NULL GROUP BY user_id
), favourites AS (
    SELECT user_id, max(item_id) FILTER (chart = 'song') AS top_song_id,
        max(item_id) FILTER (chart = 'artist') AS top_artist_id
    FROM user_top_charts WHERE chart_rank = 1 GROUP BY user_id
)
SELECT user_id, username, plays,
    list_transform(range(1, 13), lambda number: len(list_filter(months, lambda m: m = number))) AS monthly_plays,
    total_seconds, distinct_songs, top_song_id, top_artist_id,
    (SELECT count(*) FROM user_new_artists found WHERE found.user_id = totals.user_id) AS new_artists, last_played_at
FROM totals LEFT JOIN members USING (user_id) LEFT JOIN favourites USING (user_id)
