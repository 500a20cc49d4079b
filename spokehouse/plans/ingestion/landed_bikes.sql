-- The raw rows that the landed files of this feed give.
SELECT
    cells[1] AS bike_id, cells[2] AS bike_type, cells[3] AS status, cells[4] AS purchase_date,
    cells[5] AS last_service_date, cells[6] AS odometer_km, cells[7] AS battery_level,
    cells[8] AS firmware_version,
    TIMESTAMP '2025-03-01' AS _loaded_at, _source_file, _row_number
FROM data_lines
WHERE feed = 'bikes' AND cells IS NOT NULL AND overflow IS NULL
