SELECT
    count(*) AS total_rentals,
    count(*) FILTER (is_high_risk) AS high_risk_rentals,
    ((20000 * high_risk_rentals + total_rentals) // nullif(2 * total_rentals, 0) * 0.01)::DECIMAL(5, 2)
        AS anomalous_rental_probability_score,
    count(*) FILTER (flag_ultra_short_trip) AS cnt_ultra_short,
    count(*) FILTER (flag_gps_mismatch) AS cnt_gps_mismatch,
    count(*) FILTER (flag_zero_battery_ebike) AS cnt_zero_battery,
    count(*) FILTER (flag_unrealistic_speed) AS cnt_unreal_speed,
    count(*) FILTER (flag_device_reuse) AS cnt_device_reuse,
    count(*) FILTER (flag_outside_geofence) AS cnt_outside_geofence
FROM facts
