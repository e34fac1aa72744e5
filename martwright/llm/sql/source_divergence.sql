WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, count(doc)::HUGEINT AS n
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY lang, a.source, b.source
), priced AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM priced
QUALIFY part = 'pair' OR rank <= 50
