-- Every valid probe against every valid hotel vector.
SELECT probe.probe_id, coalesce(probe.top_k, 100) AS k, lower(nullif(probe.trimmed_city, '')) AS destination,
    hotel.row_idx, hotel.hotel_id, lower(hotel.trimmed_city) AS vector_city,
    list_cosine_similarity(probe.vector, hotel.vector) AS cosine,
    row_number() OVER (PARTITION BY probe.probe_id ORDER BY round(cosine, 9) DESC, hotel.row_idx)::INT
        AS vector_place
FROM valid_vectors probe, valid_vectors hotel
WHERE probe.source = 'vector_requests' AND hotel.source = 'hotel_vectors'
