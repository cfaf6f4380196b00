WITH capped AS (
    SELECT * FROM (
        SELECT *, spelling AS scope, 3 AS city_points FROM rated_listings WHERE spelling != ''
        UNION ALL
        SELECT *, '', 0 FROM rated_listings
    )
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY line_no) <= 200
), scored AS (
    SELECT search_id, destination, line_no,
        round(city_points + 0.7 * len(list_intersect(coalesce(amenities, []), offered)) + 0.4 * (rating - 7), 3)
            AS score
    FROM query_parse
    LEFT JOIN capped ON scope = coalesce(destination, '')
)
SELECT search_id, destination,
    count(line_no)::INT AS candidates,
    coalesce(list(line_no ORDER BY score DESC, line_no) FILTER (line_no IS NOT NULL), []) AS line_nos,
    coalesce(list(score ORDER BY score DESC, line_no) FILTER (line_no IS NOT NULL), []) AS scores
FROM scored
GROUP BY search_id, destination
