-- Every searchable listing as a document, with the last vector row of its name.
WITH named AS (
    SELECT trimmed_hotel_name, embedding, status
    FROM checked_vectors
    QUALIFY row_idx = max(row_idx) OVER (PARTITION BY trimmed_hotel_name)
)
SELECT row_number() OVER (ORDER BY line_no) AS id, line_no, name, shown.city, country, stars, rating,
    trimmed_address AS address, trimmed_attractions AS attractions, shown.description, amenities,
    trimmed_phone_number AS phone, trimmed_fax_number AS fax, embedding AS tower_embedding,
    coalesce(status, 'missing') AS vector_status
FROM home_listings
JOIN record_versions shown USING (line_no)
LEFT JOIN named USING (trimmed_hotel_name)
