SELECT hit.*, name, shown.city, trimmed_address AS address, stars, rating, amenities
FROM search_topk hit
JOIN record_versions shown USING (line_no)
JOIN trimmed_listings USING (line_no)
