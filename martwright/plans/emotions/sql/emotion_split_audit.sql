WITH texts AS (
    SELECT *, count(DISTINCT split_name) OVER (PARTITION BY text) > 1 AS leaks
    FROM (SELECT *, trim(regexp_replace(lower(post_text), '[\s\v\x85\p{Z}]+', ' ', 'g')) AS text FROM emotion_posts)
), splits AS (
    SELECT split_name, count(*) AS row_count,
        count(*) FILTER (post_text IS NULL) + count(*) FILTER (label IS NULL) AS missing_cells,
        count(text) - count(DISTINCT text) AS duplicate_texts, count(DISTINCT text) FILTER (leaks) AS overlap_texts,
        list(label) AS labels
    FROM texts GROUP BY split_name
)
SELECT * EXCLUDE (labels), list_transform(range(6), lambda c: len(list_filter(labels, lambda x: x = c))) AS label_counts
FROM splits
