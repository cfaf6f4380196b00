SELECT coalesce(trimmed_county_name, '') AS country,
    count(*) AS listings,
    count(DISTINCT hotel_id) AS hotels,
    count(*) FILTER (rating_num = 0) AS unrated,
    count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_coords,
    count(*) FILTER (has_description = 0) AS no_description,
    count(*) FILTER (any_amenity = 0) AS no_amenity
FROM (SELECT *, greatest(*COLUMNS('^amenity_')) AS any_amenity FROM listing_features)
JOIN trimmed_listings USING (line_no)
GROUP BY country
