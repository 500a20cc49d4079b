SELECT DISTINCT ON (rental_id)
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    duration_min, speed_kmh, revenue_bucket, COLUMNS('^flag_'), anomaly_score, is_high_risk, _source_file,
    min(run_time) OVER (PARTITION BY rental_id) AS _created_at,
    run_time AS _updated_at
FROM scored_rentals
JOIN trip_attributes USING (rental_id, age)
JOIN (VALUES ('early', TIMESTAMP '2025-02-15'), ('final', TIMESTAMP '2025-03-01')) AS runs (run, run_time) USING (run)
WHERE is_valid_record
ORDER BY rental_id, run_time DESC
