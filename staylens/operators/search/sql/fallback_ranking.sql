WITH hotels AS (
    SELECT city, hotel_id, rating, count(DISTINCT impression_id) FILTER (booked) AS bookings
    FROM current_records
    JOIN listing_rating_amenities USING (line_no)
    LEFT JOIN impressions USING (hotel_id)
    WHERE trimmed_county_name = 'Netherlands' AND city IS NOT NULL
    GROUP BY ALL
)
SELECT city,
    row_number() OVER (PARTITION BY city ORDER BY rating DESC, bookings DESC, hotel_id)::INT AS place,
    hotel_id, rating, bookings
FROM hotels
QUALIFY place <= 50
