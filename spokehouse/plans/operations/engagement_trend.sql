WITH rider_days AS (
    SELECT user_id, region, registration_date, DATE '2024-12-31' + unnest(range(61))::INT AS report_date
    FROM current_users
)
SELECT
    report_date,
    region,
    count(*) FILTER (is_registered) AS registered_riders,
    count(*) FILTER (is_registered AND last_ride >= report_date - 30) AS active_riders,
    count(*) FILTER (is_registered AND last_ride < report_date - 30) AS dormant_riders,
    count(*) FILTER (is_registered AND last_ride IS NULL) AS never_rode,
    ((20000 * active_riders + registered_riders) // nullif(2 * registered_riders, 0) * 0.01)::DECIMAL(5, 2)
        AS engagement_pct
FROM (
    SELECT
        *,
        (registration_date < report_date) IS NOT FALSE AS is_registered,
        (SELECT max(start_time) FROM trips WHERE user_id = rider.user_id AND start_time < report_date) AS last_ride
    FROM rider_days AS rider
)
GROUP BY report_date, region
