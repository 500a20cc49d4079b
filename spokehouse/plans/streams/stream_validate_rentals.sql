SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    COLUMNS('^flag_'), anomaly_score, is_high_risk, COLUMNS('^has_matching_'),
    is_valid_record, validation_errors, _source_file, _loaded_at AS _validated_at
FROM scored_rentals
WHERE run = 'as loaded'
