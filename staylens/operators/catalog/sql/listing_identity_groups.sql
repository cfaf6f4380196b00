WITH RECURSIVE keyed AS (
    SELECT line_no, hotel_id,
        nullif(lower(regexp_replace(
            COLUMNS(['hotel_name', 'city']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )), '')
    FROM item_features_build
), links AS (
    SELECT a.line_no AS here, b.line_no AS there FROM keyed a JOIN keyed b USING (hotel_id)
    UNION
    SELECT a.line_no, b.line_no FROM keyed a JOIN keyed b USING (hotel_name, city)
), reachable AS (
    SELECT line_no, line_no AS here FROM keyed
    UNION
    SELECT line_no, there FROM reachable JOIN links USING (here)
)
SELECT reachable.line_no,
    min(here) AS group_line_no,
    count(*) AS group_size,
    count(DISTINCT hotel_id) AS group_hotels
FROM reachable
JOIN keyed ON keyed.line_no = here
GROUP BY reachable.line_no
