-- uses: emotion_text_clean
WITH tokens AS (
    SELECT post_id, unnest(listed) AS token, generate_subscripts(listed, 1) AS position
    FROM (SELECT post_id, regexp_extract_all(clean_text, '[a-z]{2,}') AS listed FROM emotion_text_clean)
), windows AS (
    SELECT post_id, ' ' || word || ' ' AS padded, unnest([3, 4, 5]) AS width
    FROM (SELECT post_id, unnest(split(clean_text, ' ')) AS word FROM emotion_text_clean)
), uses(post_id, block, term) AS (
    SELECT post_id, 'word', token FROM tokens
    UNION ALL SELECT post_id, 'word', token || ' ' || lead(token) OVER (PARTITION BY post_id ORDER BY position)
    FROM tokens
    UNION ALL SELECT post_id, 'char', substr(padded, unnest(range(1, length(padded) - width + 2)), width) FROM windows
), counts AS (
    SELECT post_id, split_name, block, term, count(*) AS n FROM uses JOIN emotion_posts USING (post_id)
    WHERE term IS NOT NULL GROUP BY ALL
), vocabulary AS (
    SELECT block, term, count(*) AS holders, (SELECT count(*) FROM emotion_posts WHERE split_name = 'train') AS posts
    FROM counts WHERE split_name = 'train' GROUP BY block, term
    HAVING holders >= 2 AND (block = 'char' OR 100 * holders <= 99 * posts)
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY sum(n) DESC, term) <= 180000
)
SELECT post_id, block, term,
    if(block = 'word', 1, 0.5) * raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id, block)) AS weight
FROM (
    SELECT *, (1 + ln(n)) * (1 + ln((1 + posts) / (1 + holders))) AS raw FROM counts JOIN vocabulary USING (block, term)
)
