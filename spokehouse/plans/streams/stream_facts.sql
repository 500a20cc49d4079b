SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    duration_min, speed_kmh, revenue_bucket, anomaly_score, is_high_risk,
    age > 1 AS is_stale,
    _source_file,
    min(_loaded_at) OVER (PARTITION BY rental_id) AS _created_at
FROM typed_rentals
JOIN trip_attributes USING (rental_id, age)
LEFT JOIN (SELECT rental_id, anomaly_score, is_high_risk FROM facts) USING (rental_id)
WHERE rental_id <> '' AND age_in_load = 1 AND is_valid_record
QUALIFY age = min(age) OVER (PARTITION BY rental_id)
