-- uses: market_days
-- Leaves out the p-value, which SQL cannot state.
WITH ranked AS (
    SELECT *, isodow(chart_date) >= 6 AS on_weekend, (rank() OVER rising + count(*) OVER rising) / 2 AS place
    FROM market_days WINDOW rising AS (PARTITION BY market, window_days, measure ORDER BY value NULLS LAST)
), sides AS (
    SELECT market, window_days, measure, count(value) FILTER (on_weekend) AS weekend_days,
        count(value) FILTER (NOT on_weekend) AS weekday_days, avg(value) FILTER (on_weekend) AS weekend_mean,
        avg(value) FILTER (NOT on_weekend) AS weekday_mean, weekend_mean / nullif(weekday_mean, 0) AS ratio,
        if(weekday_days > 0, sum(place) FILTER (on_weekend AND value IS NOT NULL), NULL)
            - weekend_days * (weekend_days + 1) / 2 AS u_statistic
    FROM ranked GROUP BY market, window_days, measure
)
SELECT *, 2 * u_statistic / (weekend_days * weekday_days) - 1 AS rank_biserial FROM sides
