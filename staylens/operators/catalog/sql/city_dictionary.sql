WITH titled AS (
    SELECT city, trimmed_city_name AS spelling,
        regexp_extract_all(city, '\pL+|\PL+')
            .list_transform(lambda piece: upper(piece[1]) || piece[2:])
            .array_to_string('') AS title
    FROM home_listings
    WHERE city IS NOT NULL
)
SELECT city,
    row_number() OVER (ORDER BY length(city) DESC, city) AS priority,
    title,
    count(*) AS listings,
    count(DISTINCT spelling) AS spellings,
    count(*) FILTER (spelling = title) AS exact_listings
FROM titled
GROUP BY city, title
