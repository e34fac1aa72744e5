-- uses: emotion_ngram_tfidf
WITH weights AS (
    SELECT *, unnest(range(6)) AS class FROM emotion_ngram_tfidf JOIN emotion_posts USING (post_id) WHERE block = 'word'
), masses AS (
    SELECT class, term, 0.5 + ifnull(sum(weight) FILTER (label BETWEEN 0 AND 5 AND label != class), 0) AS mass
    FROM weights WHERE split_name = 'train' GROUP BY ALL
), sums AS (
    SELECT post_id, class, sum(weight * coefficient) AS total
    FROM weights JOIN (SELECT *, -ln(mass / sum(mass) OVER (PARTITION BY class)) AS coefficient FROM masses)
        USING (class, term)
    GROUP BY ALL
), scored AS (
    SELECT post_id, label, class, ifnull(total, 0) AS score
    FROM (SELECT *, unnest(range(6)) AS class FROM emotion_posts WHERE split_name = 'test')
    LEFT JOIN sums USING (post_id, class)
)
SELECT post_id, label, list(score ORDER BY class) AS scores,
    first(class ORDER BY round(score, 9) DESC, class)::INT AS pred_label,
    round(max(score) - list(score ORDER BY score DESC)[2], 9) AS margin
FROM scored GROUP BY post_id, label
