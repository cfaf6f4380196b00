WITH unknown AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(normalized, ' ')) AS word FROM query_normalize)
    ANTI JOIN lexicon USING (word)
    WHERE regexp_full_match(word, '[a-z]{3,}')
    GROUP BY word
), lettered AS MATERIALIZED (
    SELECT *, list_bit_or([1 << (ascii(c) - 97) FOR c IN string_split(word, '')]) AS letters
    FROM (SELECT word, frequency FROM lexicon UNION ALL SELECT word, NULL FROM unknown)
    WHERE regexp_full_match(word, '[a-z]+')
), near AS MATERIALIZED (
    -- Two edits change the length by two at most, and add and remove at most two letters.
    SELECT typed.word, known.word AS correction, known.frequency,
        damerau_levenshtein(typed.word, known.word)::INT AS edits
    FROM lettered typed
    JOIN lettered known ON bit_count(typed.letters & ~known.letters) <= 2
        AND bit_count(known.letters & ~typed.letters) <= 2
        AND abs(strlen(typed.word) - strlen(known.word)) <= 2
    WHERE typed.frequency IS NULL AND known.frequency IS NOT NULL
)
SELECT word, occurrences, correction, edits
FROM unknown
LEFT JOIN (SELECT * FROM near WHERE edits <= 2) USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY edits, frequency DESC, correction) = 1
