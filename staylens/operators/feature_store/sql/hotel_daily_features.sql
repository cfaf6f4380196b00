WITH daily AS (
    SELECT hotel_id, make_timestamp(epoch_us(shown_at))::DATE AS feature_date, count(*) AS shown,
        count(*) FILTER (clicked) AS click_count, count(*) FILTER (booked) AS booking_count
    FROM distinct_impressions
    WHERE hotel_id IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
    coalesce(sum(past.shown), 0)::BIGINT AS shown_28d,
    coalesce(sum(past.click_count), 0)::BIGINT AS clicks_28d,
    coalesce(sum(past.booking_count), 0)::BIGINT AS bookings_28d,
    sum(past.click_count) / sum(past.shown) AS click_rate_28d
FROM daily today
LEFT JOIN daily past ON past.hotel_id = today.hotel_id
    AND today.feature_date - past.feature_date BETWEEN 1 AND 28
GROUP BY ALL
