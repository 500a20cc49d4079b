SELECT
    bike_id, bike_type, status, purchase_date, last_service_date, odometer_km, battery_level, firmware_version,
    battery_level BETWEEN 0 AND 100 AS is_valid_battery,
    signed_km >= 0 AS is_valid_odometer,
    is_ebike, is_valid_record, validation_errors, _loaded_at, _source_file, _row_number
FROM typed_bikes
WHERE bike_id <> '' AND age = 1
