-- uses: content_tokens
WITH train AS (
    FROM emotion_posts JOIN content_tokens USING (post_id) WHERE split_name = 'train' AND label BETWEEN 0 AND 5
), uses AS (SELECT post_id, label, unnest(tokens) AS term FROM train),
shares AS (SELECT label, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label),
common AS (
    SELECT term FROM (
        SELECT term FROM uses GROUP BY label, term
        QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, term) <= 80)
    GROUP BY term HAVING count(*) = (SELECT count(*) FROM shares)
), terms AS (
    SELECT term, count(*) AS total FROM uses ANTI JOIN common USING (term) GROUP BY term
    HAVING count(DISTINCT post_id) >= 3
), cells AS (
    SELECT label, term, total, count(post_id) AS class_count, total - count(post_id) AS other_count
    FROM (SELECT *, unnest((SELECT list(label) FROM shares)) AS label FROM terms) LEFT JOIN uses USING (label, term)
    GROUP BY label, term, total
), scored AS (
    SELECT *, ((class_count - total * share) ** 2 / (total * share)
            + (other_count - total * (1 - share)) ** 2 / nullif(total * (1 - share), 0))
        * ln(((class_count + 1) / sum(class_count + 1) OVER own) / ((other_count + 1) / sum(other_count + 1) OVER own))
            AS score
    FROM cells JOIN shares USING (label) WINDOW own AS (PARTITION BY label)
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY score DESC, term))::INT AS keyword_rank, term,
    class_count, other_count, score
FROM scored WHERE score > 0 QUALIFY keyword_rank <= 30
