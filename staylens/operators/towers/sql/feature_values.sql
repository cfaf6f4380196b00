-- One row per item and model feature, with null as 0.
SELECT line_no, feature, amount, feature_no
FROM (
    SELECT line_no, coalesce(COLUMNS('^(rating_num|lat|lon|has_.*|description_length|amenity_.*)$'), 0)::DOUBLE
    FROM item_features_build
)
UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE line_no)))
JOIN feature_order USING (feature)
