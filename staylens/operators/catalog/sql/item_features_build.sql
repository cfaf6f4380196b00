SELECT *
FROM listing_features
SEMI JOIN home_listings USING (line_no)
