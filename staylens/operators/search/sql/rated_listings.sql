-- The searchable listings with what the rule score needs.
SELECT line_no, hotel_code AS hotel_id, city, trimmed_city_name AS spelling, rating::DOUBLE AS rating,
    amenities AS offered
FROM home_listings
JOIN listing_rating_amenities USING (line_no)
