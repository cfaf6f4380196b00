WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id) AS deliveries
    FROM hotel_vectors
    WHERE hotel_id IS NOT NULL
    QUALIFY row_idx = max(row_idx) OVER (PARTITION BY hotel_id)
)
SELECT hotel_id, row_number() OVER (ORDER BY row_idx) - 1 AS new_row_idx, row_idx AS source_row_idx,
    hotel_name, city, embedding, deliveries
FROM kept
