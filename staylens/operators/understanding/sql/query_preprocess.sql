WITH pieces AS (
    SELECT search_id, regexp_split_to_array(corrected, '[ ,;:!?()\[\]{}<>"$%&@#*]') AS parts,
        regexp_replace(rtrim(unnest(parts), '.'), '(n''t|''s|''m|''d|''ll|''re|''ve)$', '') AS token,
        generate_subscripts(parts, 1) AS token_no
    FROM corrected_searches
), words AS (
    SELECT search_id, token_no, token,
        CASE WHEN is_stop AND token NOT IN ('no', 'not', 'without', 'under', 'over', 'near', 'in', 'at', 'for')
            THEN NULL ELSE coalesce(lemma, token) END AS term
    FROM pieces
    LEFT JOIN lexicon ON word = token
    WHERE regexp_full_match(token, '[A-Za-z0-9]+')
), lists AS (
    SELECT search_id, list(token ORDER BY token_no) AS tokens,
        list(term ORDER BY token_no) FILTER (term IS NOT NULL) AS lemmas
    FROM words
    GROUP BY search_id
), expanded AS (
    SELECT search_id, list(term ORDER BY token_no) AS expanded_terms,
        list(synonyms ORDER BY token_no) AS expansions
    FROM (SELECT search_id, term, min(token_no) AS token_no FROM words GROUP BY ALL)
    JOIN lexicon ON word = term AND len(synonyms) > 0
    GROUP BY search_id
)
SELECT search_id, corrected, coalesce(tokens, []) AS tokens, coalesce(lemmas, []) AS lemmas,
    coalesce(expanded_terms, []) AS expanded_terms, coalesce(expansions, []) AS expansions
FROM corrected_searches
LEFT JOIN lists USING (search_id)
LEFT JOIN expanded USING (search_id)
