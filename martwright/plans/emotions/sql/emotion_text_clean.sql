WITH unlinked AS (
    SELECT *, ifnull(post_text, '') AS raw,
        regexp_replace(replace(lower(raw), '’', ''''), '(https?://|www\.)[^\s\v\x85\p{Z}]+', ' ', 'g') AS prose
    FROM emotion_posts
)
SELECT post_id, split_name, label,
    trim(regexp_replace(regexp_replace(regexp_replace(prose, '@[\p{L}\p{N}_]+', ' ', 'g'), '#[\p{L}\p{N}_]+', ' ', 'g'),
        '[^a-z'']+', ' ', 'g')) AS clean_text,
    len(regexp_extract_all(raw, '[^\s\v\x85\p{Z}]+'))::INT AS word_count, length(raw)::INT AS char_count
FROM unlinked
