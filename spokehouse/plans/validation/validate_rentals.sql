SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    COLUMNS('^flag_'), anomaly_score, is_high_risk,
    start_time <= end_time AS is_valid_times,
    reported_km >= 0 AS is_valid_distance,
    signed_price >= 0 AS is_valid_price,
    COLUMNS('^has_matching_'), is_valid_record, validation_errors, _loaded_at, _source_file, _row_number
FROM scored_rentals
WHERE run = 'final'
