WITH searched AS (
    SELECT now.search_id, now.user_id,
        count(past.search_id) AS prior_searches,
        count(*) FILTER (epoch_us(now.searched_at) - epoch_us(past.searched_at) <= 604800000000) AS searches_7d,
        min(epoch_us(now.searched_at) - epoch_us(past.searched_at)) // 1000000 AS seconds_since_last
    FROM distinct_searches now
    LEFT JOIN distinct_searches past ON past.user_id = now.user_id AND past.searched_at < now.searched_at
    WHERE now.user_id IS NOT NULL
    GROUP BY ALL
), acted AS (
    SELECT now.search_id, count(*) FILTER (clicked) AS prior_clicks, count(*) FILTER (booked) AS prior_bookings
    FROM distinct_searches now
    LEFT JOIN distinct_impressions past ON past.user_id = now.user_id AND shown_at < searched_at
    GROUP BY ALL
)
SELECT * FROM searched JOIN acted USING (search_id)
