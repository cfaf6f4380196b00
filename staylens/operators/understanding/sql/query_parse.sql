SELECT search_id, destination, checkin, checkout,
    TRY_CAST(regexp_extract(text, '(\d+) ?(adults|guests|people)', 1) AS INT) AS guests,
    TRY_CAST(regexp_extract(text, '(<|under) ?\$?(\d+)', 2) AS INT) AS max_price,
    amenities,
    if(flexible_cues - rigid_cues + grain_score >= 0, 'YES', 'NO') AS flexible
FROM distinct_searches
JOIN corrected_searches USING (search_id)
JOIN query_stay_dates USING (search_id)
JOIN query_flexibility USING (search_id)
JOIN text_readings ON text = corrected
LEFT JOIN text_destinations USING (text)
WHERE regexp_matches(query_text, '[^\s\v\x85\pZ]')
