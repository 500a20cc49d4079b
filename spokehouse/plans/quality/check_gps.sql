WITH on_globe AS (SELECT text FROM measured_points WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT
    rental_id, start_gps, end_gps,
    (trim(start_gps, ' ') IN (FROM on_globe)) IS TRUE AS start_gps_ok,
    (trim(end_gps, ' ') IN (FROM on_globe)) IS TRUE AS end_gps_ok,
    _loaded_at, _source_file, _row_number
FROM raw_rentals
