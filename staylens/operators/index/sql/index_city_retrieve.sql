SELECT probe_id,
    CAST(row_number() OVER (PARTITION BY probe_id ORDER BY id) AS INTEGER) AS place,
    count(*) OVER (PARTITION BY probe_id) AS matches,
    id, name, city, country, stars, rating, address, attractions, description, amenities, phone, fax
FROM vector_requests
JOIN search_index_build ON coalesce(destination, '') IN ('', city)
QUALIFY place <= coalesce(top_k, 200)
