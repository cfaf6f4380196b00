WITH latest AS (
    SELECT *
    FROM record_versions
    WHERE hotel_id IS NOT NULL AND (line_no IS NOT NULL OR change_kind IN ('upsert', 'delete'))
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id ORDER BY changed_at DESC NULLS LAST, change_id DESC, line_no DESC
    ) = 1
)
SELECT hotel_id, name, city, stars, rating, amenities, description, change_id
FROM latest
WHERE country = 'Netherlands' AND change_kind IS DISTINCT FROM 'delete'
