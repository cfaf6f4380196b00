-- Each item with its amenity names, once for every tier that its rating suits.
WITH items AS (
    SELECT line_no, hotel_id, rating_num, coalesce(list(name[9:]) FILTER (flag = 1), []) AS offered
    FROM item_features_build
    UNPIVOT (flag FOR name IN (COLUMNS('^amenity_')))
    GROUP BY ALL
)
SELECT line_no, hotel_id, offered, budget_tier, hotel_listings
FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS hotel_listings FROM items)
JOIN (VALUES ('BUDGET', 0, 3), ('MID_RANGE', 2, 4), ('LUXURY', 4, 5)) bands (budget_tier, low, high)
    ON rating_num BETWEEN low AND high
