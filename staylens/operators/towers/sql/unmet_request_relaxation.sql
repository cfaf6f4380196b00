WITH unmet AS (
    SELECT budget_tier, list_sort(list_distinct(coalesce(amenity_req, []))) AS amenities, count(*) AS requests
    FROM trip_requests
    JOIN request_match_counts USING (request_id)
    WHERE matches = 0 AND budget_tier IN ('BUDGET', 'MID_RANGE', 'LUXURY')
    GROUP BY ALL
), relaxed AS (
    SELECT budget_tier, amenities, drop_amenity, count(*) AS opened
    FROM (SELECT *, unnest(amenities) AS drop_amenity FROM unmet)
    JOIN tier_offers USING (budget_tier)
    WHERE list_has_all(list_append(offered, drop_amenity), amenities)
    GROUP BY ALL
)
SELECT budget_tier, amenities, requests, drop_amenity, coalesce(opened, 0) AS matches_after
FROM unmet
LEFT JOIN relaxed USING (budget_tier, amenities)
QUALIFY row_number() OVER (PARTITION BY budget_tier, amenities ORDER BY opened DESC, drop_amenity) = 1
