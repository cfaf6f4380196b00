SELECT user_id, name[9:] AS amenity,
    count(*) FILTER (flag = 1) AS shown_with,
    count(*) FILTER (flag = 1 AND clicked) AS clicked_with,
    clicked_with / shown_with / (count(*) FILTER (clicked) / count(*)) AS lift
FROM distinct_impressions
JOIN current_records USING (hotel_id)
JOIN (SELECT * FROM amenity_flags UNPIVOT (flag FOR name IN (COLUMNS('^amenity_')))) USING (line_no)
WHERE user_id IS NOT NULL
GROUP BY user_id, amenity
HAVING clicked_with > 0
