-- uses: attributed_events
WITH seen AS (
    SELECT user_id, event_at::DATE AS activity_date, date_trunc('month', event_at) AS month_start,
        unnest(['all', 'platform', 'plan_type', 'channel']) AS dimension,
        ifnull(unnest(['all', platform, plan_type, channel]), 'unknown') AS segment
    FROM attributed_events
)
SELECT activity_date, dimension, segment, dau, mau, dau / mau AS stickiness
FROM (SELECT activity_date, month_start, dimension, segment, count(DISTINCT user_id) AS dau FROM seen GROUP BY ALL)
JOIN (SELECT month_start, dimension, segment, count(DISTINCT user_id) AS mau FROM seen GROUP BY ALL)
    USING (month_start, dimension, segment)
