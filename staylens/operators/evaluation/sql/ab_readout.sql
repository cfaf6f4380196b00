WITH users AS (
    SELECT any_value(test_arm) = 'treatment' AS treated,
        count(DISTINCT search_id) AS searches,
        count(*) FILTER (clicked) AS clicks,
        count(*) FILTER (booked) AS bookings,
        coalesce(sum(booking_cents) FILTER (booked), 0)::BIGINT AS revenue_cents
    FROM distinct_searches asked
    LEFT JOIN distinct_impressions USING (search_id)
    WHERE asked.user_id IS NOT NULL AND test_arm IN ('control', 'treatment')
    GROUP BY asked.user_id
    HAVING count(DISTINCT test_arm) = 1
), figures AS (
    SELECT * FROM users UNPIVOT (figure FOR metric IN (searches, clicks, bookings, revenue_cents))
)
SELECT metric,
    count(*) FILTER (NOT treated) AS n_control,
    count(*) FILTER (treated) AS n_treatment,
    avg(figure) FILTER (NOT treated) AS mean_control,
    avg(figure) FILTER (treated) AS mean_treatment,
    var_samp(figure) FILTER (NOT treated) AS var_control,
    var_samp(figure) FILTER (treated) AS var_treatment,
    mean_treatment - mean_control AS difference,
    sqrt(var_control / n_control + var_treatment / n_treatment) AS std_error,
    difference / nullif(std_error, 0) AS welch_t
FROM (SELECT unnest(['searches', 'clicks', 'bookings', 'revenue_cents']) AS metric)
LEFT JOIN figures USING (metric)
GROUP BY metric
