-- uses: attributed_events
WITH played AS (SELECT *, properties ->> 'origin' AS origin FROM attributed_events WHERE event_type = 'play'),
types AS (
    SELECT user_id, origin AS favourite FROM played WHERE origin IS NOT NULL GROUP BY user_id, origin
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, origin) = 1
), crossed AS (
    SELECT user_id, ifnull(favourite, 'unknown') AS listener_type,
        unnest(['age', 'gender', 'weekday', 'weather']) AS dimension,
        ifnull(unnest([if(age BETWEEN 1 AND 100, (age // 10 * 10)::VARCHAR, NULL), gender,
            (isodow(event_at) - 1)::VARCHAR, weather]), 'unknown') AS segment
    FROM played LEFT JOIN types USING (user_id) LEFT JOIN members USING (user_id)
)
SELECT listener_type, dimension, segment, count(DISTINCT user_id) AS users, count(*) AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY listener_type, dimension) AS play_share
FROM crossed GROUP BY listener_type, dimension, segment
