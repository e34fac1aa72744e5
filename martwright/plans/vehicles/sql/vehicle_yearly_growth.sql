-- uses: vehicle_monthly_series
WITH years AS (
    SELECT series_level, series_name, year(month_start)::INT AS sale_year, sum(units)::BIGINT AS units,
        sum(revenue) AS revenue
    FROM vehicle_monthly_series GROUP BY ALL
)
SELECT *, 100 * (units / nullif(lag(units) OVER in_time, 0) - 1) AS units_growth_pct,
    100 * (revenue / nullif(lag(revenue) OVER in_time, 0) - 1) AS revenue_growth_pct,
    units / nullif(sum(units) OVER (PARTITION BY series_level, sale_year), 0) AS units_share
FROM years WINDOW in_time AS (PARTITION BY series_level, series_name ORDER BY sale_year)
