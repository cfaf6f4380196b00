-- Every listing and every distinct change, with the fields that search shows.
WITH versions AS (
    SELECT * FROM hotel_catalog
    UNION ALL BY NAME
    SELECT DISTINCT * FROM catalog_changes
), trimmed AS (
    SELECT line_no, change_id, change_kind, changed_at, hotel_code,
        coalesce(lower(hotel_facilities), '') AS facilities,
        regexp_replace(
            COLUMNS(['hotel_name', 'county_name', 'city_name', 'hotel_rating', 'description']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM versions
), classes (class, stars, rating) AS (
    VALUES ('onestar', 1, 6.0), ('twostar', 2, 6.5), ('threestar', 3, 7.5), ('fourstar', 4, 8.5),
        ('fivestar', 5, 9.5)
)
SELECT line_no, change_id, change_kind, changed_at, hotel_code AS hotel_id,
    hotel_name AS name, city_name AS city, county_name AS country,
    coalesce(stars, 3) AS stars,
    coalesce(rating, 7.0)::FLOAT AS rating,
    list_filter([
        if(regexp_matches(facilities, 'pool|swimming'), 'pool', NULL),
        if(regexp_matches(facilities, 'gym|fitness|health club'), 'gym', NULL),
        if(regexp_matches(facilities, 'wifi|wi-fi|internet'), 'wifi', NULL),
        if(regexp_matches(facilities, 'spa|wellness'), 'spa', NULL),
        if(regexp_matches(facilities, 'breakfast'), 'breakfast', NULL),
        if(regexp_matches(facilities, 'parking'), 'parking', NULL),
        if(regexp_matches(facilities, 'family room|family suite'), 'family rooms', NULL),
        if(regexp_matches(facilities, 'restaurant'), 'restaurant', NULL),
        if(regexp_matches(facilities, 'bar|lounge'), 'bar', NULL),
        if(regexp_matches(facilities, 'bicycle|bike rental'), 'bike rental', NULL)
    ], lambda amenity: amenity IS NOT NULL) AS amenities,
    description
        .regexp_replace('(?i)^HeadLine[\s\v\x85\pZ]*:[\s\v\x85\pZ]*.+?Location[\s\v\x85\pZ]*:', '')
        .regexp_replace('[\x91\x92]', '''', 'g')
        .regexp_replace('[\x93\x94]', '"', 'g')
        .regexp_replace('[\x96\x97]', '-', 'g')
        .regexp_replace('[\s\v\x85\pZ]+', ' ', 'g')
        .trim() AS description
FROM trimmed
LEFT JOIN classes ON class = lower(hotel_rating)
