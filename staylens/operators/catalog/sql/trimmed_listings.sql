-- Every listing, with trimmed copies of the text fields that jobs compare or show.
SELECT *,
    regexp_replace(
        COLUMNS('^(hotel_name|county_name|city_name|hotel_rating|address|attractions|.*_number)$'),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ) AS "trimmed_\1"
FROM hotel_catalog
