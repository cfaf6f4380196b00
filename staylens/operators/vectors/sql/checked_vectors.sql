-- The rows of both vector tables, each with its status and its vector in double precision.
WITH both_tables AS (
    SELECT 'hotel_vectors' AS source, *, embedding::DOUBLE[] AS vector FROM hotel_vectors
    UNION ALL BY NAME
    SELECT 'vector_requests' AS source, probe_id, top_k, destination AS city, query_vector::DOUBLE[] AS vector
    FROM vector_requests
)
SELECT *,
    regexp_replace(COLUMNS('^(hotel_name|city)$'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS "trimmed_\1",
    CASE
        WHEN vector IS NULL THEN 'missing'
        WHEN len(vector) != 24 THEN 'wrong_length'
        WHEN len([x FOR x IN vector IF isfinite(x)]) < 24 THEN 'not_finite'
        WHEN len([x FOR x IN vector IF x != 0]) = 0 THEN 'zero'
        ELSE 'valid'
    END AS status
FROM both_tables
