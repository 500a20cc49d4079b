SELECT
    table_name, _loaded_at, _source_file, _row_number, natural_key,
    concat_ws('|', if(natural_key <> '', NULL, missing_key), first_code, second_code) AS validation_errors,
    list_count([if(natural_key <> '', NULL, missing_key), first_code, second_code])::INT AS error_count
FROM (
    SELECT 'raw_stations', station_id, 'NULL_STATION_ID', if(abs(latitude) > 90, 'INVALID_LATITUDE', NULL),
        if(abs(longitude) > 180, 'INVALID_LONGITUDE', NULL), COLUMNS('^_')
    FROM typed_stations
    UNION ALL SELECT 'raw_bikes', bike_id, 'NULL_BIKE_ID', validation_errors, NULL, COLUMNS('^_') FROM typed_bikes
    UNION ALL SELECT 'raw_users', user_id, 'NULL_USER_ID', validation_errors, NULL, COLUMNS('^_') FROM typed_users
    UNION ALL SELECT 'raw_rentals', rental_id, 'NULL_RENTAL_ID', validation_errors, NULL, COLUMNS('^_')
    FROM typed_rentals
) AS checked (table_name, natural_key, missing_key, first_code, second_code)
