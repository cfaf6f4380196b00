WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel_catalog)
    UNPIVOT INCLUDE NULLS (cell FOR source IN (COLUMNS(*)))
)
SELECT column_name,
    count(source) AS row_count,
    count(source) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(if(column_type = 'VARCHAR', length(cell), NULL))::INT AS max_length
FROM (DESCRIBE hotel_catalog)
LEFT JOIN cells ON source = column_name
GROUP BY column_name
