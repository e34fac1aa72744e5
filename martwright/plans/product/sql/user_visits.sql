-- uses: attributed_events
-- One row per visit: a user's events with no pause of more than 30 minutes between them.
WITH marked AS (
    SELECT *, event_at > lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) + INTERVAL 30 MINUTES AS opens
    FROM attributed_events
)
SELECT user_id, min(event_at) AS visit_start, max(event_at) AS visit_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'play') AS plays,
    max(try_cast(properties ->> 'scroll_depth' AS INT)) FILTER (event_type = 'scroll') AS depth
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_at) AS visit_no FROM marked)
GROUP BY user_id, visit_no
