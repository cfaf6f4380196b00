-- The item features of every listing, of any country.
WITH present AS (
    SELECT line_no, hotel_code, city_code, trimmed_hotel_rating,
        CASE WHEN COLUMNS(['hotel_name', 'city_name', 'county_code', 'description', 'attractions'])
            NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
                '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
        THEN COLUMNS(['hotel_name', 'city_name', 'county_code', 'description', 'attractions']) END,
        string_split(map_coords, '|')
            .list_transform(lambda piece: TRY_CAST(regexp_extract(
                piece, '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
            ) AS DOUBLE))
            .list_transform(lambda number: if(isfinite(number), number, NULL)) AS coords
    FROM trimmed_listings
)
SELECT line_no, hotel_code AS hotel_id, hotel_name, city_name AS city, city_code,
    county_code AS country_code,
    coalesce(
        list_position(['OneStar', 'TwoStar', 'ThreeStar', 'FourStar', 'FiveStar'], trimmed_hotel_rating), 0
    ) AS rating_num,
    coords[1] AS lat,
    coords[2] AS lon,
    (description IS NOT NULL)::INT AS has_description,
    coalesce(length(description), 0)::INT AS description_length,
    (attractions IS NOT NULL)::INT AS has_attractions,
    COLUMNS('^amenity_')
FROM present
JOIN amenity_flags USING (line_no)
