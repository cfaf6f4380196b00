WITH replies AS (
    SELECT search_id, json_extract(if(json_valid(date_entities), date_entities, '[]'), '$[*]') AS entities
    FROM distinct_searches
), entries AS (
    SELECT search_id, generate_subscripts(entities, 1)::INT AS entity_no, unnest(entities) AS entity
    FROM replies
    WHERE list_bool_and([json_type(item) IS NOT DISTINCT FROM 'OBJECT' FOR item IN entities])
)
SELECT search_id, entity_no,
    entity ->> '$.dim' AS dim,
    entity ->> '$.value.type' AS value_type,
    entity ->> '$.value.value' AS point_value,
    entity ->> '$.value.grain' AS grain,
    entity ->> '$.value.from.value' AS from_value,
    entity ->> '$.value.from.grain' AS from_grain,
    entity ->> '$.value.to.value' AS to_value,
    entity ->> '$.value.to.grain' AS to_grain
FROM entries
