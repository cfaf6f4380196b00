-- The first, then longest, city of every normalised and every corrected text. A tab marks each word
-- boundary, so that a plain substring search respects them.
WITH texts AS (
    SELECT text, regexp_replace(lower(text), '\w+', chr(9) || '\0' || chr(9), 'g') AS marked
    FROM (SELECT normalized AS text FROM query_normalize UNION SELECT corrected FROM corrected_searches)
), cities AS (
    SELECT title, priority,
        chr(9) || trim(regexp_replace(city, '\w+', chr(9) || '\0' || chr(9), 'g'), chr(9)) || chr(9)
            AS name
    FROM city_dictionary
)
SELECT text, arg_min(title, (strpos(marked, name), priority)) AS destination
FROM texts
JOIN cities ON contains(marked, name)
GROUP BY text
