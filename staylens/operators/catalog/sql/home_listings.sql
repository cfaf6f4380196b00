-- The searchable listings, with their city as search compares it.
SELECT *, lower(nullif(trimmed_city_name, '')) AS city
FROM trimmed_listings
WHERE trimmed_county_name = 'Netherlands'
