WITH scored AS (
    SELECT probe_id, row_idx, hotel_id, vector_place,
        round(if(city = destination, 3, 0) + 0.4 * (rating::DOUBLE - 7), 3) AS score
    FROM probe_cosines
    JOIN current_records USING (hotel_id)
    JOIN listing_rating_amenities USING (line_no)
    WHERE vector_place <= 500
)
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, vector_place)::INT AS place,
    row_idx, hotel_id, vector_place, score
FROM scored
QUALIFY place <= 50
