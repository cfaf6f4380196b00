WITH placed AS (
    SELECT row_idx, trimmed_city AS city, vector::DOUBLE[24] AS vector
    FROM valid_vectors
    WHERE source = 'hotel_vectors' AND trimmed_city != ''
)
SELECT a.city,
    count(*) FILTER (a.row_idx = b.row_idx) AS vectors,
    avg(array_cosine_similarity(a.vector, b.vector)) FILTER (a.city = b.city AND a.row_idx != b.row_idx)
        AS same_city,
    avg(array_cosine_similarity(a.vector, b.vector)) FILTER (a.city != b.city) AS cross_city
FROM placed a, placed b
GROUP BY a.city
