-- Every different raw row under the name of the curated table that it feeds, with the values tracked there.
SELECT 'dim_stations' AS table_name, station_id AS id, age, _loaded_at, is_valid_record,
    [station_name, capacity::TEXT, status, city_zone, latitude::TEXT, longitude::TEXT] AS tracked
FROM typed_stations
UNION ALL SELECT 'dim_bikes', bike_id, age, _loaded_at, is_valid_record,
    [battery_level::TEXT, odometer_km::TEXT, last_service_date::TEXT, firmware_version, status]
FROM typed_bikes
UNION ALL SELECT 'dim_users', user_id, age, _loaded_at, is_valid_record, [email, phone, kyc_status, region, address]
FROM typed_users
UNION ALL SELECT 'fact_rentals', rental_id, age, _loaded_at, is_valid_record, [] FROM typed_rentals
