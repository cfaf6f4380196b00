WITH guesses AS (
    SELECT label, regexp_extract_all(lower(text), '[a-z]+') AS words, CASE
        WHEN list_has_any(words, ['luxury', 'luxurious', 'upscale', 'premium']) THEN 0
        WHEN list_has_any(words, ['cheap', 'affordable', 'budget', 'inexpensive']) THEN 2
        ELSE 3
    END AS guess
    FROM budget_texts
    WHERE text IS NOT NULL AND label BETWEEN 0 AND 3
), classes AS (
    SELECT tier,
        (SELECT coalesce(avg((label = guess)::INT), 0) FROM guesses WHERE guess = code) AS p,
        (SELECT coalesce(avg((label = guess)::INT), 0) FROM guesses WHERE label = code) AS r,
        (SELECT count(*) FROM guesses WHERE label = code) AS support
    FROM (VALUES (0, 'LUXURY'), (1, 'MID_RANGE'), (2, 'BUDGET'), (3, 'UNSPECIFIED')) names (code, tier)
)
SELECT coalesce(tier, 'MACRO') AS tier,
    round_even(avg(p), 4) AS "precision",
    round_even(avg(r), 4) AS recall,
    round_even(avg(if(p + r = 0, 0, 2 * p * r / (p + r))), 4) AS f1,
    sum(support)::BIGINT AS support,
    if(grouping(tier) = 1, (SELECT round_even(coalesce(avg((label = guess)::INT), 0), 4) FROM guesses), NULL)
        AS accuracy
FROM classes
GROUP BY ROLLUP (tier)
