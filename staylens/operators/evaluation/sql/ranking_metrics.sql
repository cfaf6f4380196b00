WITH lists AS (
    SELECT ranker, search_id, hotel_id, row_number() OVER (
        PARTITION BY ranker, search_id ORDER BY max(score) FILTER (NOT isnan(score)) DESC NULLS LAST, hotel_id
    ) AS place
    FROM ranker_runs
    GROUP BY ranker, search_id, hotel_id
), relevant AS (
    SELECT search_id, hotel_id, pow(2, max(grade)) - 1 AS gain,
        row_number() OVER (PARTITION BY search_id ORDER BY max(grade) DESC) AS ideal_place
    FROM judgments
    WHERE grade BETWEEN 1 AND 3
    GROUP BY search_id, hotel_id
), ideals AS (
    SELECT search_id, count(*) AS total, sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal
    FROM relevant
    GROUP BY search_id
)
SELECT ranker, search_id,
    count(*) AS listed,
    coalesce(sum(gain / log2(place + 1)) FILTER (place <= 10), 0) / any_value(ideal) AS ndcg,
    coalesce(1 / min(place) FILTER (place <= 10 AND gain > 0), 0) AS reciprocal_rank,
    count(gain) FILTER (place <= 10) / 10 AS "precision",
    count(gain) FILTER (place <= 10) / any_value(total) AS recall
FROM lists
LEFT JOIN relevant USING (search_id, hotel_id)
LEFT JOIN ideals USING (search_id)
GROUP BY ranker, search_id
