SELECT
    bike_id, last_service_date, maintenance_flag,
    max(start_time) AS last_rental_at,
    count(rental_id) FILTER (is_since) AS rentals_since_service,
    coalesce(sum(distance_km) FILTER (is_since), 0)::DECIMAL(20, 3) AS km_since_service,
    coalesce(sum(duration_sec) FILTER (is_since AND duration_sec > 0), 0)::BIGINT AS seconds_since_service
FROM (
    SELECT *, (start_time::DATE > last_service_date) IS NOT FALSE AS is_since
    FROM bike_checks
    LEFT JOIN (FROM trips WHERE start_time < TIMESTAMP '2025-03-01') USING (bike_id)
)
GROUP BY ALL
