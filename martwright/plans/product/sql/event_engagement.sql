-- uses: attributed_events
WITH seen AS (SELECT *, date_trunc('month', event_at)::DATE AS month_start FROM attributed_events)
SELECT month_start, event_type, count(*) AS event_count, count(DISTINCT user_id) AS users, users / active AS adoption,
    event_count / users AS frequency, count(DISTINCT (user_id, event_at::DATE)) / users AS avg_days_used
FROM seen JOIN (SELECT month_start, count(DISTINCT user_id) AS active FROM seen GROUP BY ALL) USING (month_start)
GROUP BY month_start, event_type, active
