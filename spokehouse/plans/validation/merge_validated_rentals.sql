SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    is_valid_record, validation_errors,
    coalesce(first_load, _loaded_at) AS _loaded_at,
    _source_file,
    coalesce(first_row, _row_number) AS _row_number,
    if(newest._loaded_at < TIMESTAMP '2025-02-15', TIMESTAMP '2025-02-15', TIMESTAMP '2025-03-01') AS _validated_at
FROM newest_rentals AS newest
LEFT JOIN (SELECT rental_id, _loaded_at AS first_load, _row_number AS first_row FROM early_rentals) USING (rental_id)
