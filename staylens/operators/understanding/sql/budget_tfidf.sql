WITH texts AS (
    SELECT text_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS words
    FROM budget_texts
    WHERE text IS NOT NULL
), counts AS (
    SELECT text_id, term, count(*)::INT AS tf
    FROM (
        SELECT text_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM texts
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 8000
), weighed AS (
    SELECT *, (1 + ln(tf)) * (1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + df))) AS raw
    FROM counts
    JOIN vocabulary USING (term)
)
SELECT text_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight
FROM weighed
