WITH encoded AS (
    SELECT request_id, (
        [coalesce(list_contains(amenity_req, name), false)::INT FOR name IN [
            'wifi', 'pool', 'spa', 'gym', 'parking', 'breakfast', 'restaurant', 'bar',
            'airport_shuttle', 'air_conditioning', 'front_desk_24h', 'non_smoking', 'garden',
            'family_rooms', 'bike_rental', 'pets_allowed', 'room_service', 'laundry', 'concierge', 'lift'
        ]] || [CASE budget_tier WHEN 'MID_RANGE' THEN 1 WHEN 'LUXURY' THEN 2 ELSE 0 END, guests, stay_nights, flexible]
    ) AS numbers
    FROM trip_requests
)
SELECT request_id,
    [coalesce(number::FLOAT, 'NaN'::FLOAT) FOR number IN numbers] AS vector,
    (24 - list_count(numbers))::INT AS nan_count
FROM encoded
