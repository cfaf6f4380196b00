WITH shown AS (
    SELECT hotel_id, clicked, avg(coalesce(clicked, false)::INT) OVER (PARTITION BY slot) AS rate
    FROM distinct_impressions
    WHERE hotel_id IS NOT NULL
)
SELECT hotel_id,
    count(*) FILTER (clicked) AS clicks,
    sum(rate) AS expected,
    (clicks + 5) / (expected + 5) AS appeal
FROM shown
GROUP BY hotel_id
