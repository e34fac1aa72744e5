WITH needs AS (
    SELECT *, if(json_valid(props), props, NULL) AS document,
        unnest(['user_id', 'event_at'] || CASE
            WHEN event_type = 'play' THEN ['song_id', 'origin'] WHEN event_type = 'favorite' THEN ['song_id']
            WHEN event_type IN ('impression', 'click') THEN ['area', 'index', 'discount_pct']
            WHEN event_type = 'scroll' THEN ['scroll_depth'] WHEN event_type = 'landing' THEN ['cost']
            WHEN event_type = 'purchase' THEN ['amount'] WHEN event_type = 'search' THEN ['query'] ELSE [] END)
            AS attribute
    FROM (SELECT DISTINCT * FROM app_events)
), states AS (
    SELECT received_at::DATE AS received_date, event_type, attribute,
        CASE WHEN attribute = 'user_id' THEN if(user_id IS NULL, 'missing', 'present')
            WHEN attribute = 'event_at' THEN if(event_at IS NULL, 'missing', 'present')
            WHEN attribute = 'song_id' THEN if(song_id IS NULL, 'missing', 'present')
            WHEN props IS NOT NULL AND json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (document ->> attribute) != '' THEN 'present' ELSE 'missing' END AS state
    FROM needs
)
SELECT received_date, event_type, attribute, count(*) AS event_count,
    count(*) FILTER (state = 'missing') AS missing_count, count(*) FILTER (state = 'unreadable') AS unreadable_count,
    avg((state = 'present')::INT) AS present_share
FROM states GROUP BY ALL
