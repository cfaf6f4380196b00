SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY vector_place)::INT AS place,
    row_idx, hotel_id, cosine, fallback
FROM (
    SELECT *, count(*) FILTER (vector_city = destination) OVER (PARTITION BY probe_id) = 0 AS fallback
    FROM probe_cosines
)
WHERE fallback OR vector_city = destination
QUALIFY place <= k
