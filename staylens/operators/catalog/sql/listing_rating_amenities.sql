SELECT line_no, stars, rating, amenities
FROM record_versions
WHERE line_no IS NOT NULL
