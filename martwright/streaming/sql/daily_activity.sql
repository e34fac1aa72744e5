-- uses: attributed_events
SELECT event_at::DATE AS activity_date, ifnull(platform, 'unknown') AS platform, count(*) AS event_count,
    count(*) FILTER (event_type = 'play') AS plays, count(DISTINCT user_id) AS dau
FROM attributed_events GROUP BY ALL
