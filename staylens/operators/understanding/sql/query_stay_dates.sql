WITH stays AS (
    SELECT search_id,
        TRY_CAST(regexp_extract(from_value, '^\d{4}-\d\d-\d\d') AS DATE) AS checkin,
        TRY_CAST(regexp_extract(to_value, '^\d{4}-\d\d-\d\d') AS DATE) AS checkout
    FROM date_entities_read
    WHERE dim = 'time' AND value_type = 'interval' AND from_value != '' AND to_value != ''
    QUALIFY entity_no = min(entity_no) OVER (PARTITION BY search_id)
)
SELECT search_id, checkin, checkout, (checkout - checkin)::INT AS nights
FROM distinct_searches
LEFT JOIN stays USING (search_id)
