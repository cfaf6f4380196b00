WITH texts AS (
    SELECT line_no, coalesce(lower(hotel_facilities), '') AS text,
        regexp_extract_all(text, '[\pL\pN_]+') AS words
    FROM hotel_catalog
)
SELECT line_no,
    regexp_matches(text, 'wifi|wi.fi|internet|wireless')::INT AS amenity_wifi,
    regexp_matches(text, 'pool|swimming')::INT AS amenity_pool,
    list_contains(words, 'spa')::INT AS amenity_spa,
    (list_contains(words, 'gym') OR regexp_matches(text, 'fitness|workout'))::INT AS amenity_gym,
    contains(text, 'parking')::INT AS amenity_parking,
    contains(text, 'breakfast')::INT AS amenity_breakfast,
    contains(text, 'restaurant')::INT AS amenity_restaurant,
    list_contains(words, 'bar')::INT AS amenity_bar,
    regexp_matches(text, 'airport.(shuttle|transfer|transport)')::INT AS amenity_airport_shuttle,
    regexp_matches(text, 'air.condition')::INT AS amenity_air_conditioning,
    regexp_matches(text, '24.hour|front.desk')::INT AS amenity_front_desk_24h,
    regexp_matches(text, 'non?.smoking')::INT AS amenity_non_smoking,
    list_contains(words, 'garden')::INT AS amenity_garden,
    regexp_matches(text, 'family.room')::INT AS amenity_family_rooms,
    regexp_matches(text, 'bike.rental|bicycle')::INT AS amenity_bike_rental,
    list_has_any(words, ['pet', 'dog'])::INT AS amenity_pets_allowed,
    regexp_matches(text, 'room.service')::INT AS amenity_room_service,
    regexp_matches(text, 'laundry|dry.clean')::INT AS amenity_laundry,
    contains(text, 'concierge')::INT AS amenity_concierge,
    (list_contains(words, 'lift') OR contains(text, 'elevator'))::INT AS amenity_lift
FROM texts
