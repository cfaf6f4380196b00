WITH sides AS (
    SELECT search_id, coalesce(amenities, []) AS asked,
        list_intersect(flatten(expansions), ['pool', 'gym', 'wifi', 'spa', 'breakfast', 'parking',
            'family rooms', 'restaurant', 'bar', 'bike rental']) AS implied
    FROM query_preprocess
    JOIN text_readings ON text = corrected
)
SELECT search_id,
    list_sort(list_distinct(asked || implied)) AS amenities,
    list_sort([name FOR name IN implied IF NOT list_contains(asked, name)]) AS added
FROM sides
