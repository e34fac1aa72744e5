-- uses: unit_history
-- What is left, r, of the n months before the test year once their least-squares line is taken off.
SELECT series_level, series_name, t, count(*) OVER series AS n,
    y - regr_intercept(y, t) OVER series - t * regr_slope(y, t) OVER series AS r
FROM unit_history WHERE split_name != 'test'
WINDOW series AS (PARTITION BY series_level, series_name) QUALIFY n >= 24
