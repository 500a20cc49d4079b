-- Every different raw row of the four tables with its result and ranks.
SELECT table_name, natural_key, status, validation_errors, is_valid_record, age, age_in_load, COLUMNS('^_')
FROM (
    SELECT 'raw_stations' AS table_name, station_id AS natural_key, * FROM typed_stations
    UNION ALL BY NAME SELECT 'raw_bikes' AS table_name, bike_id AS natural_key, * FROM typed_bikes
    UNION ALL BY NAME SELECT 'raw_users' AS table_name, user_id AS natural_key, kyc_status AS status, * FROM typed_users
    UNION ALL BY NAME SELECT 'raw_rentals' AS table_name, rental_id AS natural_key, * FROM typed_rentals
)
