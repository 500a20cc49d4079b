-- Every different raw rental row, typed, checked and ranked.
SELECT
    typed.*,
    abs(reported_km) AS distance_km,
    abs(signed_price) AS price,
    if(end_time < start_time, 'END_BEFORE_START', NULL) AS validation_errors,
    validation_errors IS NULL AS is_valid_record,
    age,
    age_in_load
FROM (
    SELECT trim(COLUMNS('(_id|_gps|device_info)$'), ' '),
        lower(trim(COLUMNS('^(plan_type|channel)$'), ' ')),
        (SELECT moment FROM delivered_times WHERE text = start_time) AS start_time,
        (SELECT moment FROM delivered_times WHERE text = end_time) AS end_time,
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 0))::BIGINT FROM delivered_numbers WHERE text = duration_sec)
            AS duration_sec,
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 3)) FROM delivered_numbers WHERE text = distance_km) AS reported_km,
        (SELECT TRY_CAST(numeral AS DECIMAL(10, 2)) FROM delivered_numbers WHERE text = price) AS signed_price,
        regexp_full_match(is_flagged, '(?i) *(y|yes|true|1) *') AS is_flagged,
        COLUMNS('^_')
    FROM (SELECT DISTINCT * FROM raw_rentals)
) AS typed
JOIN raw_row_ranks USING (_loaded_at, _source_file, _row_number)
WHERE table_name = 'raw_rentals'
