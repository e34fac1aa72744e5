-- uses: attributed_events
SELECT user_id, dimension, bucket_no, count(*) AS plays,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY user_id, dimension) AS share_pct
FROM (
    SELECT user_id, unnest(['weekday', 'hour']) AS dimension,
        unnest([dayofweek(event_at) + 1, hour(event_at)])::INT AS bucket_no
    FROM attributed_events WHERE event_type = 'play'
)
GROUP BY user_id, dimension, bucket_no
