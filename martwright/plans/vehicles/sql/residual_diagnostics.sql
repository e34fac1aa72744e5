-- uses: unit_history
-- Leaves out the p-value, which SQL cannot state.
WITH residuals AS (
    SELECT series_level, series_name, t, y - lag(y, 12) OVER (PARTITION BY series_level, series_name ORDER BY t) AS e
    FROM unit_history WHERE split_name != 'test' QUALIFY e IS NOT NULL
), described AS (
    SELECT series_level, series_name, count(*)::INT AS n, avg(e) AS mean, stddev_samp(e) AS deviation
    FROM residuals GROUP BY ALL HAVING count(*) > 12
), lags AS (
    SELECT described.*, now.t - before.t AS lag,
        sum((now.e - mean) * (before.e - mean)) / nullif(deviation ** 2 * (n - 1), 0) AS acf
    FROM described JOIN residuals now USING (series_level, series_name)
    JOIN residuals before USING (series_level, series_name)
    WHERE lag BETWEEN 1 AND 12 GROUP BY series_level, series_name, n, mean, deviation, lag
)
SELECT series_level, series_name, n AS residual_count, mean AS residual_mean, deviation AS residual_std,
    n * (n + 2) * sum(acf ** 2 / (n - lag)) AS q_statistic
FROM lags GROUP BY series_level, series_name, n, mean, deviation
