WITH asked AS (
    SELECT search_id, coalesce(lower(destination), '') AS place_name, coalesce(list_sort(amenities), []) AS wanted
    FROM query_parse
), wishes AS (
    SELECT DISTINCT place_name, wanted FROM asked
), candidates AS (
    SELECT *, 3 AS city_points FROM wishes JOIN rated_listings ON city = place_name
    UNION ALL
    SELECT *, 0 FROM (SELECT * FROM wishes ANTI JOIN rated_listings ON city = place_name), rated_listings
), ranked AS (
    SELECT place_name, wanted, line_no, hotel_id,
        round(city_points + 0.7 * len(list_intersect(wanted, offered)) + 0.4 * (rating - 7), 3) AS score,
        row_number() OVER (PARTITION BY place_name, wanted ORDER BY score DESC, line_no)::INT AS place
    FROM candidates
    QUALIFY place <= 10
)
SELECT search_id, place, line_no, hotel_id, score
FROM asked
JOIN ranked USING (place_name, wanted)
