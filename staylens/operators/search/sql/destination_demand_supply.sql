WITH asked AS (
    SELECT search_id, user_id, lower(destination) AS city,
        [name FOR name IN coalesce(amenities, [])
            IF name NOT IN ('air conditioning', 'pet friendly', 'airport shuttle')] AS wanted
    FROM query_parse
    JOIN distinct_searches USING (search_id)
), checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM rated_listings WHERE city = asked.city AND list_has_all(offered, wanted)
    ) AS met
    FROM asked
)
SELECT city, listings,
    count(search_id) AS searches,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (NOT met) AS unmet_searches,
    searches / listings AS searches_per_listing
FROM city_dictionary
LEFT JOIN checked USING (city)
GROUP BY city, listings
