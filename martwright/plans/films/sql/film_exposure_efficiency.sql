-- uses: boxoffice_daily_ingest
WITH films AS (
    SELECT market, movie_code, min(title) AS title, count(*) AS chart_days,
        ifnull(sum(audience), 0)::BIGINT AS audience, ifnull(sum(shows), 0)::BIGINT AS shows,
        ifnull(sum(screens), 0)::BIGINT AS screen_days
    FROM boxoffice_daily_ingest GROUP BY ALL
)
SELECT *, audience / chart_days AS avg_daily_audience, audience / nullif(shows, 0) AS audience_per_show,
    audience / nullif(screen_days, 0) AS audience_per_screen_day, shows / nullif(screen_days, 0) AS shows_per_screen_day
FROM films QUALIFY shows >= median(shows) OVER (PARTITION BY market)
