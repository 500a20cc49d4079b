-- What the fact table derives from a rental row alone. Quotients are rounded in whole numbers.
SELECT
    rental_id,
    age,
    TRY_CAST(sign(duration_sec) * ((200 * abs(duration_sec) + 60) // 120) * 0.01 AS DECIMAL(10, 2)) AS duration_min,
    TRY_CAST(
        if(duration_sec > 0, ((distance_km * 1000)::BIGINT * 720 + duration_sec) // (2 * duration_sec) * 0.01, NULL)
        AS DECIMAL(10, 2)
    ) AS speed_kmh,
    strftime(start_time, '%a') AS day_of_week,
    hour(start_time)::INT AS hour_of_day,
    week(start_time)::INT AS week_of_year,
    coalesce(['LOW', 'MEDIUM', 'HIGH'][list_position([price < 50, price < 150, price < 500], true)], 'PREMIUM')
        AS revenue_bucket,
    -- Unicode's capital of the sharp s is SS, which DuckDB does not apply by itself.
    upper(replace(channel, 'ß', 'ss')) AS shown_channel,
    upper(replace(plan_type, 'ß', 'ss')) AS shown_plan
FROM typed_rentals
