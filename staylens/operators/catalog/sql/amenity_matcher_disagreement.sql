WITH verdicts AS (
    SELECT replace(flag_name[9:], '_', ' ') AS amenity, flag = 1 AS flagged,
        list_contains(amenities, amenity) AS listed
    FROM (SELECT * FROM amenity_flags UNPIVOT (flag FOR flag_name IN (COLUMNS('^amenity_'))))
    JOIN listing_rating_amenities USING (line_no)
)
SELECT amenity,
    count(*) FILTER (listed AND flagged) AS in_both,
    count(*) FILTER (listed AND NOT flagged) AS list_only,
    count(*) FILTER (flagged AND NOT listed) AS flag_only,
    count(*) FILTER (NOT listed AND NOT flagged) AS in_neither
FROM unnest(['pool', 'gym', 'wifi', 'spa', 'breakfast', 'parking', 'family rooms', 'restaurant', 'bar',
    'bike rental']) shared (amenity)
LEFT JOIN verdicts USING (amenity)
GROUP BY amenity
