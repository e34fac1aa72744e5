-- uses: ab_unit_table
WITH steps AS (
    SELECT if(visits = 0, 0, clicks_yearly / visits) AS score, count(*) FILTER (subscription_type = 'yearly') AS hits,
        count(*) - hits AS misses
    FROM ab_unit_table GROUP BY score
), points AS (
    SELECT *, row_number() OVER falling AS point_no,
        sum(hits) OVER falling / nullif(sum(hits) OVER (), 0) AS y,
        sum(misses) OVER falling / nullif(sum(misses) OVER (), 0) AS x
    FROM steps WINDOW falling AS (ORDER BY score DESC)
), strips AS (
    SELECT *, (x - lag(x, 1, 0) OVER curve) * (y + lag(y, 1, 0) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (ORDER BY point_no)
)
SELECT point_no, score, y AS true_positive_rate, x AS false_positive_rate, sum(area) OVER () AS auc FROM strips
