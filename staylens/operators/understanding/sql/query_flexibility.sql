WITH votes AS (
    SELECT search_id, sum(CASE
        WHEN list_has_any([grain, from_grain, to_grain], ['week', 'month', 'quarter', 'year', 'decade']) THEN 1
        WHEN coalesce(grain, from_grain, to_grain) IS NOT NULL THEN -1
        ELSE 0
    END) AS total
    FROM date_entities_read
    WHERE dim = 'time'
    GROUP BY search_id
)
SELECT search_id,
    flexible_cues - rigid_cues AS cue_score,
    coalesce(total, 1)::INT AS grain_score,
    if(cue_score + grain_score >= 0, 'YES', 'NO') AS flexible
FROM flexibility_cues
LEFT JOIN votes USING (search_id)
