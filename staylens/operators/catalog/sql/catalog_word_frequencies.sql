SELECT word,
    count(*) AS occurrences,
    count(DISTINCT line_no) AS listings,
    word IN (SELECT word FROM lexicon) AS in_lexicon
FROM (SELECT line_no, unnest(regexp_extract_all(lower(description), '\pL+')) AS word FROM description_clean)
GROUP BY word
