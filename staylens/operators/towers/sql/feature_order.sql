-- The 26 model features, numbered in column order.
SELECT column_name AS feature, row_number() OVER () AS feature_no
FROM (DESCRIBE SELECT * FROM item_features_build)
WHERE regexp_full_match(column_name, 'rating_num|lat|lon|has_.*|description_length|amenity_.*')
