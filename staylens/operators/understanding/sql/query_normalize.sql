-- DuckDB has no compatibility decomposition. This covers accents, full-width forms, the common
-- ligatures and the ellipsis; the tests check the rest of Unicode against Python's tables.
SELECT search_id,
    string_split(lower(coalesce(query_text, '')), '')
        .list_transform(lambda c: if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c))
        .array_to_string('')
        .strip_accents()
        .replace('ﬁ', 'fi').replace('ﬂ', 'fl').replace('…', '...')
        .replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe').replace('þ', 'th')
        .replace('€', 'EUR').replace('£', 'PS').replace('—', '--')
        .translate('øđðł‘’“”–', 'oddl''''""-')
        .regexp_replace('[\s\v\x85\pZ]', ' ', 'g')
        .regexp_replace('[^ -~]', '', 'g')
        .regexp_replace(' +', ' ', 'g')
        .trim() AS normalized
FROM distinct_searches
