-- uses: unit_history
WITH targets AS (
    SELECT *, unnest(['naive', 'seasonal_3', 'seasonal_6', 'seasonal_12']) AS model_name,
        unnest([1, 3, 6, 12]) AS period
    FROM (SELECT *, min(t) OVER (PARTITION BY split_name) AS origin FROM unit_history QUALIFY max(t) OVER () >= 35)
    WHERE split_name != 'train'
)
SELECT now.series_level, now.series_name, now.split_name, model_name, avg(abs(past.y - now.y)) AS mae,
    sqrt(avg((past.y - now.y) ** 2)) AS rmse, avg(past.y - now.y) AS bias,
    100 * avg(2 * abs(past.y - now.y) / greatest(abs(past.y) + abs(now.y), 1e-9)) AS smape,
    100 * sum(abs(past.y - now.y)) / greatest(sum(abs(now.y)), 1e-9) AS wape
FROM targets now JOIN unit_history past ON past.series_level = now.series_level AND past.series_name = now.series_name
    AND past.t = origin - period + (now.t - origin) % period
GROUP BY ALL
