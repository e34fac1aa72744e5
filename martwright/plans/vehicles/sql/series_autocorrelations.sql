-- uses: detrended_history
SELECT now.series_level, now.series_name, lag, ifnull(sum(now.r * before.r) / nullif(sum(now.r ** 2), 0), 0) AS acf
FROM (SELECT *, unnest(range(1, least(n, 37)))::INT AS lag FROM detrended_history) now
LEFT JOIN detrended_history before
    ON (before.series_level, before.series_name, before.t) = (now.series_level, now.series_name, now.t - lag)
GROUP BY ALL
