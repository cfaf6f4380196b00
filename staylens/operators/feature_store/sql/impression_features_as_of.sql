WITH latest AS (
    SELECT impression_id, shown.hotel_id, change_id, stars, rating, amenities, CASE
        WHEN change_kind = 'upsert' THEN 'changed'
        WHEN change_kind = 'delete' THEN 'deleted'
        WHEN line_no IS NOT NULL THEN 'catalog'
        ELSE 'unknown'
    END AS record_state
    FROM distinct_impressions shown
    LEFT JOIN record_versions record ON record.hotel_id = shown.hotel_id
        AND (line_no IS NOT NULL OR (change_kind IN ('upsert', 'delete') AND changed_at <= shown_at))
    QUALIFY row_number() OVER (
        PARTITION BY impression_id ORDER BY changed_at DESC NULLS LAST, change_id DESC, line_no DESC
    ) = 1
)
SELECT impression_id, hotel_id, record_state, change_id,
    CASE WHEN record_state != 'deleted' THEN COLUMNS(['stars', 'rating', 'amenities']) END
FROM latest
