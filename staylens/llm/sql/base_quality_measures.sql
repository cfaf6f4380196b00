-- The rule measures of each document, by listing all its lines and five-word windows.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
phrases AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
windows AS (
    SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(5) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.n_dup_lines, 0) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts
LEFT JOIN lines USING (doc_id)
LEFT JOIN repeats USING (doc_id)
