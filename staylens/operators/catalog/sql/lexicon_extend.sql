WITH mentions AS (
    SELECT word, occurrences FROM catalog_word_frequencies
    WHERE listings >= greatest(20, 0.001 * (SELECT count(*) FROM hotel_catalog))
    UNION ALL
    SELECT unnest(regexp_extract_all(strip_accents(replace(lower(city_name), 'ß', 'ss')), '\w+')), 1
    FROM hotel_catalog
), added AS (
    SELECT word, sum(occurrences)::BIGINT AS frequency
    FROM mentions
    ANTI JOIN lexicon USING (word)
    WHERE regexp_full_match(word, '[a-z]{3,}')
    GROUP BY word
), singulars AS (
    SELECT word, arg_min(regexp_replace(word, ending, base), rule) AS lemma
    FROM added, (
        VALUES (1, '([^s])s$', '\1'), (2, '(s|x|z|ch|sh)es$', '\1'), (3, 'ies$', 'y'), (4, 'men$', 'man')
    ) endings (rule, ending, base)
    WHERE regexp_matches(word, ending)
        AND regexp_replace(word, ending, base) IN (SELECT word FROM lexicon UNION SELECT word FROM added)
    GROUP BY word
)
SELECT * FROM lexicon
UNION ALL
SELECT word, frequency, lemma, false, NULL
FROM added
LEFT JOIN singulars USING (word)
