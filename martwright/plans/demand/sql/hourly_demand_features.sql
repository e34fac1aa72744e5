WITH timed AS (
    SELECT DISTINCT *, date_trunc('hour', event_at) AS hour_start, event_at::DATE AS day
    FROM app_events WHERE event_at IS NOT NULL
), hours AS (
    SELECT hour_start, hour_start::DATE AS day, hour(hour_start)::INT AS hour_no, month(hour_start)::INT AS month_no
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed)
), skies AS (
    SELECT day, weather AS sky FROM timed WHERE weather IS NOT NULL GROUP BY day, weather
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, weather) = 1
)
SELECT hour_start, ifnull(played, 0) AS demand, hour_no, month_no,
    CASE WHEN hour_no < 6 THEN 'dawn' WHEN hour_no < 12 THEN 'morning' WHEN hour_no < 18 THEN 'afternoon'
        ELSE 'evening' END AS day_part,
    isodow(day) >= 6 AS is_weekend, hour_no BETWEEN 7 AND 9 OR hour_no BETWEEN 17 AND 19 AS is_rush_hour,
    is_rush_hour AND NOT is_weekend AS is_commute,
    CASE WHEN month_no BETWEEN 3 AND 5 THEN 'spring' WHEN month_no BETWEEN 6 AND 8 THEN 'summer'
        WHEN month_no BETWEEN 9 AND 11 THEN 'autumn' ELSE 'winter' END AS season,
    ifnull(sky, 'unknown') AS weather, temp_c, (floor(temp_c / 5) * 5)::INT AS temp_bin, temp_c <= 0 AS is_freezing
FROM hours LEFT JOIN skies USING (day)
LEFT JOIN (SELECT day, max(temp_c) AS temp_c FROM timed GROUP BY day) USING (day)
LEFT JOIN (SELECT hour_start, count(*) AS played FROM timed WHERE event_type = 'play' GROUP BY ALL) USING (hour_start)
