-- Each search's normalised text with its misspelled words replaced.
SELECT search_id, string_agg(coalesce(correction, word), ' ' ORDER BY word_no) AS corrected
FROM (
    SELECT search_id, string_split(normalized, ' ') AS words, unnest(words) AS word,
        generate_subscripts(words, 1) AS word_no
    FROM query_normalize
)
LEFT JOIN spelling_corrections USING (word)
GROUP BY search_id
