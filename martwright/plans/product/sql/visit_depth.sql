-- uses: user_visits
SELECT user_id, count(*) AS visits, count(DISTINCT visit_start::DATE) AS visit_days,
    avg(event_count) AS events_per_visit,
    avg(date_diff('second', visit_start, visit_end)) AS avg_dwell_seconds,
    max(date_diff('second', visit_start, visit_end)) AS max_dwell_seconds,
    avg(depth) AS avg_scroll_depth, max(depth) AS max_scroll_depth
FROM user_visits GROUP BY user_id
