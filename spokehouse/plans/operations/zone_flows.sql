SELECT
    start_city_zone, end_city_zone, day_of_week, hour_of_day,
    count(*) AS rentals,
    count(DISTINCT nullif(user_id, '')) AS riders,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
    quantile_disc(duration_sec, 0.5) FILTER (duration_sec > 0) AS median_duration_sec
FROM zoned_trips
WHERE start_time IS NOT NULL
GROUP BY ALL
