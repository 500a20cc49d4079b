WITH fields AS (
    SELECT 'raw_stations' AS table_name, unnest(['latitude', 'longitude', 'capacity', 'install_date']) AS field_name
    UNION ALL SELECT 'raw_bikes', unnest(['purchase_date', 'last_service_date', 'odometer_km', 'battery_level'])
    UNION ALL SELECT 'raw_users', unnest(['dob', 'registration_date'])
    UNION ALL SELECT 'raw_rentals', unnest(['start_time', 'end_time', 'duration_sec', 'distance_km', 'price'])
),
converted AS (
    UNPIVOT (
        SELECT COLUMNS('^_'), latitude, longitude, capacity, install_date FROM typed_stations
        UNION ALL BY NAME
        SELECT COLUMNS('^_'), purchase_date, last_service_date, signed_km AS odometer_km, battery_level FROM typed_bikes
        UNION ALL BY NAME SELECT COLUMNS('^_'), dob, registration_date FROM typed_users
        UNION ALL BY NAME
        SELECT COLUMNS('^_'), start_time, end_time, duration_sec, reported_km AS distance_km, signed_price AS price
        FROM typed_rentals
    ) ON COLUMNS('^[a-z]')::TEXT INTO NAME field_name VALUE value
)
SELECT
    table_name,
    field_name,
    row_count - count(text) AS blank_values,
    count(value) AS converted_values,
    count(text) - count(value) AS failed_values,
    count(DISTINCT value) AS distinct_values
FROM fields
JOIN raw_row_counts USING (table_name)
LEFT JOIN (SELECT * FROM delivered_values WHERE trim(text, ' ') <> '') USING (field_name)
LEFT JOIN converted USING (field_name, _loaded_at, _source_file, _row_number)
GROUP BY table_name, field_name, row_count
