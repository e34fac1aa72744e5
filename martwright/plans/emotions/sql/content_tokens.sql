-- uses: emotion_text_clean, content_lexicon
WITH words AS (
    SELECT post_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS position
    FROM (SELECT post_id, regexp_extract_all(clean_text, '[a-z]+') AS listed FROM emotion_text_clean)
), kept AS (
    SELECT post_id, list(term ORDER BY position) AS terms FROM words JOIN content_lexicon USING (word)
    WHERE length(word) >= 3 AND length(term) >= 3 GROUP BY post_id
)
SELECT post_id, ifnull(terms, []) AS tokens, len(tokens)::INT AS token_count FROM emotion_posts
LEFT JOIN kept USING (post_id)
