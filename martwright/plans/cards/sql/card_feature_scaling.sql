-- uses: card_cells
WITH filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS x FROM card_cells
), shaped AS (
    SELECT cust_id, position, recipe, CASE
        WHEN recipe LIKE 'winsor%'
            THEN greatest(least(x, quantile_cont(x, 0.99) OVER own), quantile_cont(x, 0.01) OVER own)
        WHEN recipe LIKE 'log%' AND feature NOT SIMILAR TO '.*frequency|prc_full_payment|tenure'
            THEN ln(1 + greatest(x, 0))
        ELSE x END AS y
    FROM (SELECT *, unnest(['raw_standard', 'winsor_standard', 'log_standard', 'log_robust']) AS recipe FROM filled)
    WINDOW own AS (PARTITION BY recipe, position)
), statistics AS (
    SELECT recipe, position, if(recipe LIKE '%robust', median(y), avg(y)) AS centre,
        if(recipe LIKE '%robust', quantile_cont(y, 0.75) - quantile_cont(y, 0.25), stddev_pop(y)) AS spread
    FROM shaped GROUP BY recipe, position
)
SELECT cust_id, recipe, list((y - centre) / if(spread = 0, 1, spread) ORDER BY position) AS features
FROM shaped JOIN statistics USING (recipe, position) GROUP BY ALL
