SELECT
    table_name, (row_number() OVER (PARTITION BY table_name ORDER BY natural_key))::INT AS sample_no,
    natural_key, detail, _source_file
FROM (
    SELECT 'dim_stations', station_id, station_name, _source_file FROM current_stations
    UNION ALL SELECT 'dim_bikes', bike_id, bike_type, _source_file FROM current_bikes
    UNION ALL SELECT 'dim_users', user_id, region, _source_file FROM current_users
    UNION ALL SELECT 'fact_rentals', rental_id, channel, _source_file FROM trips
) AS curated (table_name, natural_key, detail, _source_file)
QUALIFY sample_no <= 3
