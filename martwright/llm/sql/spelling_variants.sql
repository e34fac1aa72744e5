-- uses: letter_runs
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM letter_runs WHERE length(word) >= 7 GROUP BY word HAVING count(*) >= 2
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION
    SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form, max(n) AS form_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS (
    SELECT word, form, form_n FROM words JOIN best USING (word) WHERE form_n >= 10 * n
), chains(word, reached, steps) AS (
    SELECT word, word, 0 FROM words
    UNION ALL
    SELECT chains.word, form, steps + 1 FROM chains JOIN forms ON forms.word = reached
), roots AS (
    SELECT word, arg_max(reached, steps) AS root FROM chains GROUP BY word
)
SELECT word, forms.form, root, n, coalesce(n_near, 0) AS n_near, forms.form_n
FROM words JOIN roots USING (word) LEFT JOIN best USING (word) LEFT JOIN forms USING (word)
