SELECT search_id, destination
FROM query_normalize
LEFT JOIN text_destinations ON text = normalized
