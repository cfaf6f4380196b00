WITH shown AS (
    SELECT impression_id, search_id, hotel_id, slot, guests, max_price, flexible,
        coalesce(len(asked.amenities), 0)::INT AS wanted, stars, rating,
        coalesce(city = lower(destination), false)::INT AS city_match,
        len(list_intersect(coalesce(asked.amenities, []), hotel.amenities))::INT AS overlap,
        CASE WHEN booked THEN 2 WHEN clicked THEN 1 ELSE 0 END AS label
    FROM distinct_impressions
    JOIN query_parse asked USING (search_id)
    JOIN current_records USING (hotel_id)
    JOIN listing_rating_amenities hotel USING (line_no)
)
SELECT * EXCLUDE (label), round(3 * city_match + 0.7 * overlap + 0.4 * (rating::DOUBLE - 7), 3) AS rule_score,
    label
FROM shown
