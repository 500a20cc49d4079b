SELECT
    station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone, install_date, status,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_valid_gps,
    capacity >= 1 AS is_valid_capacity,
    is_valid_record, validation_errors, _loaded_at, _source_file, _row_number
FROM typed_stations
WHERE station_id <> '' AND age = 1
