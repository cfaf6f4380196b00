SELECT probe_id, vector_place AS place, row_idx, hotel_id, cosine
FROM probe_cosines
WHERE vector_place <= k
