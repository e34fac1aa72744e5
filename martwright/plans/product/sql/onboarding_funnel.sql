-- uses: attributed_events, first_sign_ups
WITH first_day AS (
    SELECT user_id, event_type, {'at': event_at, 'id': event_id} AS place
    FROM attributed_events JOIN first_sign_ups USING (user_id) WHERE event_at <= signed_up_at + INTERVAL 24 HOURS
), step_2 AS (
    SELECT user_id, min(e.place) AS place FROM first_day e JOIN first_sign_ups before USING (user_id)
    WHERE event_type = 'main_screen' AND e.place > before.place GROUP BY user_id
), step_3 AS (
    SELECT user_id, min(e.place) AS place FROM first_day e JOIN step_2 before USING (user_id)
    WHERE event_type = 'play' AND e.place > before.place GROUP BY user_id
), step_4 AS (
    SELECT user_id, min(e.place) AS place FROM first_day e JOIN step_3 before USING (user_id)
    WHERE event_type = 'favorite' AND e.place > before.place GROUP BY user_id
), counted AS (
    SELECT dimension, segment, [count(*), count(step_2.place), count(step_3.place), count(step_4.place)] AS counts
    FROM (
        SELECT user_id, unnest(['all', 'channel', 'platform']) AS dimension,
            ifnull(unnest(['all', channel, platform]), 'unknown') AS segment
        FROM first_sign_ups)
    LEFT JOIN step_2 USING (user_id) LEFT JOIN step_3 USING (user_id) LEFT JOIN step_4 USING (user_id) GROUP BY ALL
)
SELECT dimension, segment, step_no, ['sign_up', 'main_screen', 'play', 'favorite'][step_no] AS step_name,
    counts[step_no] AS users, users / counts[1] AS conversion, 1 - users / nullif(counts[step_no - 1], 0) AS drop_off
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM counted)
