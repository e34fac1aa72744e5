-- uses: boxoffice_daily_ingest
-- Each market's daily measures within each trailing window.
WITH totals AS (
    SELECT market, chart_date, sum(audience) AS audience, sum(shows) AS shows,
        max(chart_date) OVER (PARTITION BY market) - chart_date AS age
    FROM boxoffice_daily_ingest GROUP BY market, chart_date
)
SELECT market, window_days, chart_date, unnest(['audience', 'shows', 'audience_per_show']) AS measure,
    unnest([audience::DOUBLE, shows::DOUBLE, audience / nullif(shows, 0)]) AS value
FROM (SELECT *, unnest([14, 365]) AS window_days FROM totals) WHERE age < window_days
