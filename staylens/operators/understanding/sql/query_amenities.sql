SELECT search_id, amenities
FROM query_normalize
JOIN text_readings ON text = normalized
