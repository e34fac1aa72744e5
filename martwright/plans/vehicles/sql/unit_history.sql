-- uses: vehicle_monthly_series
-- Each series' units y, a gap counting as 0, at each time t from 0.
SELECT series_level, series_name, split_name, ifnull(units, 0)::DOUBLE AS y,
    row_number() OVER (PARTITION BY series_level, series_name ORDER BY month_start) - 1 AS t
FROM vehicle_monthly_series
