-- uses: emotion_bayes_scores
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY margin DESC, post_id) AS place, count(*) OVER () AS n
    FROM emotion_bayes_scores WHERE label BETWEEN 0 AND 5
), kept AS (
    FROM (SELECT *, unnest([100, 90, 80, 70, 60, 50]) AS coverage_pct FROM ranked)
    WHERE place <= greatest(n * coverage_pct // 100, 1)
), classes AS (
    SELECT coverage_pct, class, avg((label = pred_label)::INT) AS f1
    FROM (SELECT *, unnest([label, pred_label]) AS class FROM kept) GROUP BY ALL
)
SELECT coverage_pct, count(*) AS kept_count, min(margin) AS min_margin, avg((label = pred_label)::INT) AS accuracy,
    (SELECT avg(f1) FROM classes WHERE classes.coverage_pct = kept.coverage_pct) AS macro_f1
FROM kept GROUP BY coverage_pct
