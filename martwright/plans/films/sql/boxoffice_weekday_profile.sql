-- uses: market_days
SELECT market, window_days, measure, (isodow(chart_date) - 1)::INT AS weekday, count(value) AS days,
    avg(value) AS mean_value
FROM market_days GROUP BY ALL
