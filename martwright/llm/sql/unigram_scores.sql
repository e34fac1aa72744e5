WITH RECURSIVE bits(doc_id, digits, step, remainder) AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT DISTINCT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(remainder, if(step % 8 = 0, ascii(digits[step // 8 + 1]), 0)) AS fed FROM bits)
    WHERE step < 8 * length(digits)
), splits AS (
    SELECT doc_id, xor(remainder, 4294967295) % 7 = 2 AS held_out FROM bits WHERE step = 8 * length(digits)
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ), '')) AS token
    FROM documents JOIN splits USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
