SELECT search_id, flexible_cues, rigid_cues
FROM query_normalize
JOIN text_readings ON text = normalized
