-- uses: attributed_events
WITH users AS (
    SELECT user_id, min(event_at) AS signed_up_at, date_trunc('week', min(event_at))::DATE AS cohort_week
    FROM attributed_events WHERE event_type = 'sign_up' GROUP BY user_id
), triangle AS (
    SELECT cohort_week, cohort_size,
        unnest(range(((SELECT max(event_at)::DATE FROM attributed_events) - cohort_week) // 7 + 1))::INT AS week_offset
    FROM (SELECT cohort_week, count(*) AS cohort_size FROM users GROUP BY ALL)
), returned AS (
    SELECT cohort_week, (event_at::DATE - cohort_week) // 7 AS week_offset, count(DISTINCT user_id) AS any_event,
        count(DISTINCT user_id) FILTER (event_type = 'play') AS played
    FROM attributed_events JOIN users USING (user_id) WHERE event_at > signed_up_at GROUP BY ALL
)
SELECT *, retained_users / cohort_size AS retention FROM (
    SELECT cohort_week, unnest(['any', 'play']) AS return_event, week_offset, cohort_size,
        ifnull(unnest([any_event, played]), 0) AS retained_users
    FROM triangle LEFT JOIN returned USING (cohort_week, week_offset))
