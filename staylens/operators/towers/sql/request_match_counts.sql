WITH by_hotel AS (
    SELECT request_id, count(*) AS items, any_value(hotel_listings) AS barred
    FROM trip_requests
    JOIN tier_offers USING (budget_tier)
    WHERE list_has_all(offered, list_distinct(coalesce(amenity_req, [])))
    GROUP BY request_id, hotel_id
)
SELECT request_id,
    coalesce(sum(items), 0)::BIGINT AS matches,
    ((SELECT count(*) FROM item_features_build) - coalesce(sum(barred), 0))::BIGINT AS negative_pool,
    count(items) > 0 AS trainable
FROM trip_requests
LEFT JOIN by_hotel USING (request_id)
GROUP BY request_id
