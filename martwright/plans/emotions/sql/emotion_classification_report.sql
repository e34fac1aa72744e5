-- uses: emotion_bayes_scores
WITH cells AS (
    SELECT label, pred_label, count(post_id) AS n, sum(n) OVER (PARTITION BY label) AS actual,
        sum(n) OVER (PARTITION BY pred_label) AS claimed
    FROM (SELECT (cell // 6)::INT AS label, (cell % 6)::INT AS pred_label FROM range(36) grid(cell))
    LEFT JOIN emotion_bayes_scores USING (label, pred_label) GROUP BY label, pred_label
), classes AS (
    SELECT label, sum(n)::BIGINT AS support, list(n ORDER BY pred_label) AS confusion,
        list(n / greatest(actual, 1) ORDER BY pred_label) AS confusion_shares,
        first(pred_label ORDER BY n DESC, pred_label) FILTER (pred_label != label AND n > 0) AS most_confused_with,
        max(n / greatest(claimed, 1)) FILTER (pred_label = label) AS "precision",
        max(n / greatest(actual, 1)) FILTER (pred_label = label) AS recall,
        max(2 * n / greatest(actual + claimed, 1)) FILTER (pred_label = label) AS f1
    FROM cells GROUP BY label
)
SELECT *, sum(recall * support) OVER () / greatest(sum(support) OVER (), 1) AS accuracy, avg(f1) OVER () AS macro_f1,
    sum(f1 * support) OVER () / greatest(sum(support) OVER (), 1) AS weighted_f1
FROM classes
