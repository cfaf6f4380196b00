-- Each hotel's last listing in the file.
SELECT *, hotel_code AS hotel_id, lower(nullif(trimmed_city_name, '')) AS city
FROM trimmed_listings
WHERE hotel_code IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY hotel_code)
