-- Every different raw station row, typed, checked and ranked.
SELECT
    typed.*,
    CASE WHEN abs(latitude) > 90 THEN 'INVALID_LATITUDE' WHEN abs(longitude) > 180 THEN 'INVALID_LONGITUDE' END
        AS validation_errors,
    validation_errors IS NULL AS is_valid_record,
    age,
    age_in_load
FROM (
    SELECT trim(COLUMNS('^(station_id|station_name|neighborhood|city_zone)$'), ' '),
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 6)) FROM delivered_numbers WHERE text = latitude) AS latitude,
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 6)) FROM delivered_numbers WHERE text = longitude) AS longitude,
        (SELECT TRY_CAST(numeral AS DECIMAL(5, 0))::INT FROM delivered_numbers WHERE text = capacity) AS capacity,
        (SELECT day FROM delivered_dates WHERE text = install_date) AS install_date,
        upper(trim(status, ' ')) AS status,
        COLUMNS('^_')
    FROM (SELECT DISTINCT * FROM raw_stations)
) AS typed
JOIN raw_row_ranks USING (_loaded_at, _source_file, _row_number)
WHERE table_name = 'raw_stations'
