-- The amenities and date cues of every normalised and every corrected text.
WITH texts AS (
    SELECT normalized AS text FROM query_normalize
    UNION
    SELECT corrected FROM corrected_searches
), phrases (amenity, pattern) AS (
    VALUES ('pool', 'pool'), ('bar', 'bar'),
        ('wifi', 'wifi|wi-fi|wi fi|wireless|internet'),
        ('gym', 'gym|fitness (center|centre|room|club)|workout room|health club'),
        ('spa', 'spa|wellness (center|centre)|thermal bath|hot tub|jacuzzi|sauna|steam room'),
        ('breakfast', 'breakfast|(full|half) board|all inclusive'),
        ('parking', 'parking|car park|garage'),
        ('family rooms', 'family (rooms|suite|apartment)|(family|kids|child) friendly'),
        ('restaurant', 'restaurant|dining'),
        ('bike rental', '(bike|bicycle) (rental|hire)|cycling'),
        ('air conditioning', 'air conditioning|air con|ac|a/c|climate control'),
        ('pet friendly', '(pet|dog) friendly|(pets|dogs) allowed'),
        ('airport shuttle', 'airport (shuttle|transfer|pickup)|shuttle service')
), mentions AS (
    SELECT text,
        list(amenity ORDER BY length(regexp_replace(lower(text), '\b(' || pattern || ')\b.*', '')))
            AS amenities
    FROM texts
    JOIN phrases ON regexp_matches(lower(text), '\b(' || pattern || ')\b')
    GROUP BY text
), cues (flexible, pattern) AS (
    SELECT true, unnest([
        'flexib\w*', 'around', 'approx(imately)?', 'sometimes?', 'any\s*time', 'anytime', 'open to',
        'roughly', 'or so', 'give or take', 'not fixed', 'no fixed dates?', 'early \w+',
        'mid[-\s]\w+', 'late \w+', 'next (month|week|weekend|few weeks)',
        '(this|coming) (summer|spring|autumn|fall|winter)',
        '(summer|spring|autumn|fall|winter) (trip|holiday|vacation|break|season)',
        'any (day|weekend|week)',
        'when(ever)? (it.s|is|its|you.re|there.s) (cheaper|available|best|good)',
        'cheapest time', 'best time to', 'doesn.?t matter', 'don.?t mind when'
    ])
    UNION ALL
    SELECT false, unnest([
        'exactly', 'specifically', 'must be', 'only (on|from|between|during)',
        'need to (be|check|arrive|leave)', 'have to (be|check|arrive|leave)', 'cannot change',
        'can.?t change', 'fixed dates?', 'confirmed dates?', 'already booked', 'no flexibility'
    ])
), counted AS (
    SELECT text, count(*) FILTER (flexible) AS flexible_cues, count(*) FILTER (NOT flexible) AS rigid_cues
    FROM texts
    JOIN cues ON regexp_matches(lower(text), '\b(' || pattern || ')\b')
    GROUP BY text
)
SELECT text, amenities, coalesce(flexible_cues, 0)::INT AS flexible_cues,
    coalesce(rigid_cues, 0)::INT AS rigid_cues
FROM texts
LEFT JOIN mentions USING (text)
LEFT JOIN counted USING (text)
