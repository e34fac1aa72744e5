-- uses: classified_fetches
-- The term of every content word that is not, and does not stand for, a stop word.
WITH landed AS (FROM classified_fetches WHERE feed = 'lexicon' AND is_current),
stop_words AS (SELECT unnest(payload ->> '$.stopwords[*]') AS stop_word FROM landed),
words AS (
    SELECT entry ->> 'form' AS word, min(entry ->> 'lemma') AS term
    FROM (SELECT unnest(entries) AS entry FROM landed)
    WHERE (entry ->> 'pos') IN ('noun', 'verb', 'adj', 'adv') GROUP BY ALL
)
SELECT * FROM words ANTI JOIN stop_words ON stop_word IN (word, term) WHERE term IS NOT NULL
