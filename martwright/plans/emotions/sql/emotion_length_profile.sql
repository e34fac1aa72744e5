-- uses: emotion_text_clean
WITH marked AS (
    SELECT *, quantile_cont(word_count, 0.25) OVER box AS q1, quantile_cont(word_count, 0.75) OVER box AS q3,
        word_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM emotion_text_clean WHERE label BETWEEN 0 AND 5 WINDOW box AS (PARTITION BY split_name, label)
)
SELECT split_name, label, count(*) AS posts, q1, median(word_count) AS median, q3,
    min(word_count) FILTER (inside) AS lower_whisker, max(word_count) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM marked GROUP BY ALL
