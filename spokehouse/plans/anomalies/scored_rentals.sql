-- Scored records of four runs: over all loads, over those before 2025-02-15, over those before 2025-02-14, and over
-- all loads with each rental seeing only the bike and station rows loaded up to its own `horizon`.
WITH seen AS (
    SELECT 'final' AS run, TIMESTAMP 'infinity' AS horizon, * FROM located_rentals WHERE age = 1
    UNION ALL SELECT 'as loaded', _loaded_at, * FROM located_rentals WHERE age = 1
    UNION ALL SELECT 'early', TIMESTAMP '2025-02-14 23:59:59.999999', *
    FROM located_rentals SEMI JOIN early_rentals USING (rental_id, age)
    UNION ALL SELECT 'a day short', TIMESTAMP '2025-02-13 23:59:59.999999', *
    FROM located_rentals WHERE _loaded_at < TIMESTAMP '2025-02-14' QUALIFY age = min(age) OVER (PARTITION BY rental_id)
),
flagged AS (
    SELECT
        *,
        (duration_sec < 60) IS TRUE AS flag_ultra_short_trip,
        (reported_km <> 0 AND 5 * abs(gps_km - reported_km) > reported_km) IS TRUE AS flag_gps_mismatch,
        (
            SELECT arg_min((is_ebike AND battery_level = 0) IS TRUE, bike.age)
            FROM typed_bikes AS bike
            WHERE bike.bike_id = nullif(seen.bike_id, '') AND bike._loaded_at <= horizon
        ) IS TRUE AS flag_zero_battery_ebike,
        (duration_sec > 0 AND 72 * reported_km > duration_sec) IS TRUE AS flag_unrealistic_speed,
        EXISTS (
            FROM seen AS other
            WHERE other.run = seen.run AND other.device_info = nullif(seen.device_info, '')
                AND other.user_id <> seen.user_id
                AND date_trunc('hour', other.start_time) BETWEEN date_trunc('hour', seen.start_time) - INTERVAL 1 DAY
                    AND date_trunc('hour', seen.start_time) + INTERVAL 1 DAY
        ) AS flag_device_reuse,
        coalesce(start_gps, '') <> '' AND NOT EXISTS (
            FROM typed_stations AS station
            WHERE pickup_lat > latitude - 0.005 AND pickup_lat < latitude + 0.005
                AND pickup_lon > longitude - 0.005 AND pickup_lon < longitude + 0.005
                AND station._loaded_at <= horizon
        ) AS flag_outside_geofence,
        EXISTS (FROM typed_bikes AS bike WHERE bike.bike_id = seen.bike_id AND bike._loaded_at <= horizon)
            AS has_matching_bike,
        EXISTS (FROM typed_stations AS station WHERE station_id = start_station_id AND station._loaded_at <= horizon)
            AS has_matching_station
    FROM seen
)
SELECT *, list_sum([*COLUMNS('^flag_')]::INT[])::INT AS anomaly_score, anomaly_score > 1 AS is_high_risk
FROM flagged
