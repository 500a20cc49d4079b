-- Every different raw bike row, typed, checked and ranked.
SELECT
    typed.*,
    abs(signed_km) AS odometer_km,
    bike_type = 'EBIKE' AS is_ebike,
    if(battery_level < 0 OR battery_level > 100, 'INVALID_BATTERY', NULL) AS validation_errors,
    validation_errors IS NULL AS is_valid_record,
    age,
    age_in_load
FROM (
    SELECT trim(COLUMNS('^(bike_id|firmware_version)$'), ' '),
        upper(trim(COLUMNS('^(bike_type|status)$'), ' ')),
        (SELECT day FROM delivered_dates WHERE text = purchase_date) AS purchase_date,
        (SELECT day FROM delivered_dates WHERE text = last_service_date) AS last_service_date,
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 2)) FROM delivered_numbers WHERE text = odometer_km) AS signed_km,
        (SELECT TRY_CAST(numeral AS DECIMAL(5, 2)) FROM delivered_numbers WHERE text = battery_level) AS battery_level,
        COLUMNS('^_')
    FROM (SELECT DISTINCT * FROM raw_bikes)
) AS typed
JOIN raw_row_ranks USING (_loaded_at, _source_file, _row_number)
WHERE table_name = 'raw_bikes'
