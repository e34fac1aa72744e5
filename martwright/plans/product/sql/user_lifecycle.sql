-- uses: attributed_events
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', event_at)::DATE AS month_start FROM attributed_events),
states AS (
    SELECT month_start, now.user_id IS NOT NULL AS is_active, before.user_id IS NOT NULL AS was_active,
        month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first
    FROM active now
    FULL JOIN (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM active) before
        USING (user_id, month_start)
)
SELECT month_start, count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (is_active AND was_active) AS current_users,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS resurrected_users,
    count(*) FILTER (NOT is_active) AS dormant_users
FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
) LEFT JOIN states USING (month_start)
GROUP BY month_start
