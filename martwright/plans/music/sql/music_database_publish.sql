WITH users AS (
    SELECT user_id, username FROM members
), artists AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
), albums AS (
    SELECT album_id, min(album_title) AS album_title, min(release_date) AS release_date, min(artist_id) AS artist_id
    FROM song_catalog WHERE album_id IS NOT NULL GROUP BY album_id
), songs AS (
    SELECT song_id, song_title, duration_seconds, album_id FROM song_catalog
), history AS (
    SELECT DISTINCT event_id, user_id, song_id, event_at AS played_at FROM app_events WHERE event_type = 'play'
), play_details AS (
    SELECT history.*, username, song_title, album_title, artist_name
    FROM history LEFT JOIN users USING (user_id) LEFT JOIN songs USING (song_id) LEFT JOIN albums USING (album_id)
    LEFT JOIN artists USING (artist_id)
), described(table_name, table_kind, row_count, value_counts, layout) AS (
    SELECT 'users', 'table', count(*), [count(user_id), count(username)], ['user_id bigint', 'username string']
    FROM users
    UNION ALL
    SELECT 'artists', 'table', count(*), [count(artist_id), count(artist_name)], ['artist_id bigint', 'artist_name string']
    FROM artists
    UNION ALL
    SELECT 'albums', 'table', count(*), [count(album_id), count(album_title), count(release_date), count(artist_id)],
        ['album_id bigint', 'album_title string', 'release_date date', 'artist_id bigint']
    FROM albums
    UNION ALL
    SELECT 'songs', 'table', count(*), [count(song_id), count(song_title), count(duration_seconds), count(album_id)],
        ['song_id bigint', 'song_title string', 'duration_seconds int', 'album_id bigint']
    FROM songs
    UNION ALL
    SELECT 'history', 'table', count(*), [count(event_id), count(user_id), count(song_id), count(played_at)],
        ['event_id bigint', 'user_id bigint', 'song_id bigint', 'played_at timestamp_ntz']
    FROM history
    UNION ALL
    SELECT 'play_details', 'view', count(*),
        [count(event_id), count(user_id), count(song_id), count(played_at),
         count(username), count(song_title), count(album_title), count(artist_name)],
        ['event_id bigint', 'user_id bigint', 'song_id bigint', 'played_at timestamp_ntz',
         'username string', 'song_title string', 'album_title string', 'artist_name string']
    FROM play_details
)
SELECT table_name, split_part(layout[place], ' ', 1) AS column_name, table_kind, place::INT AS column_position,
    split_part(layout[place], ' ', 2) AS data_type, row_count, value_counts[place] AS value_count
FROM (SELECT *, generate_subscripts(layout, 1) AS place FROM described)
