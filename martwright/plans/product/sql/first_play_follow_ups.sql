-- uses: attributed_events
WITH starters AS (
    SELECT *, unnest(['favorite', 'follow_playlist', 'purchase', 'invite']) AS follow_up
    FROM (SELECT user_id, min(event_at) AS started FROM attributed_events WHERE event_type = 'play' GROUP BY user_id)
), waits AS (
    SELECT starters.user_id, follow_up, min(date_diff('second', started, event_at)) AS wait
    FROM starters LEFT JOIN attributed_events e
        ON e.user_id = starters.user_id AND event_type = follow_up AND event_at >= started
    GROUP BY ALL
)
SELECT follow_up, count(*) AS starters, count(wait) AS converted, count(wait) / count(*) AS conversion,
    avg(wait) / 3600 AS avg_hours_to_convert
FROM waits GROUP BY follow_up
