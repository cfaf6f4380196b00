WITH rules AS (
    SELECT word AS rule, synonyms FROM lexicon WHERE len(synonyms) > 0
), texts AS (
    SELECT 'rule' AS side, rule, NULL AS id, unnest(list_prepend(rule, synonyms)) AS text FROM rules
    UNION SELECT 'rule', rule, NULL, word FROM rules JOIN lexicon ON lemma = rule
    UNION SELECT 'listing', NULL, line_no, unnest([hotel_facilities, description]) FROM home_listings
    UNION SELECT 'search', NULL, search_id, query_text FROM search_log
), worded AS MATERIALIZED (
    -- Each text as its words with a blank around every one.
    SELECT side, rule, id,
        ' ' || string_split(lower(coalesce(text, '')), '')
            .list_transform(lambda c: if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c))
            .array_to_string('')
            .strip_accents()
            .replace('ﬁ', 'fi').replace('ﬂ', 'fl').replace('€', 'eur').replace('£', 'ps')
            .replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe').replace('þ', 'th')
            .translate('øđðł²', 'oddl2')
            .regexp_replace('[\s\v\x85\pZ…—‘’“”–]', ' ', 'g')
            .regexp_replace('[^ -~]', '', 'g')
            .regexp_extract_all('[a-z0-9]+')
            .array_to_string(' ') || ' ' AS words
    FROM texts
), tagged AS MATERIALIZED (
    SELECT said.side, said.id,
        coalesce(list_sort(list(DISTINCT phrase.rule) FILTER (phrase.rule IS NOT NULL)), []) AS tags
    FROM (FROM worded WHERE side != 'rule') said
    LEFT JOIN (FROM worded WHERE side = 'rule' AND trim(words) != '') phrase
        ON contains(said.words, phrase.words)
    GROUP BY ALL
)
SELECT search.id AS search_id, search.tags AS wanted, count(listing.id) AS matches,
    min(listing.id) AS first_line_no
FROM (FROM tagged WHERE side = 'search') search
LEFT JOIN (FROM tagged WHERE side = 'listing') listing ON list_has_all(listing.tags, search.tags)
GROUP BY ALL
