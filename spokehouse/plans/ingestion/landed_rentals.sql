-- The raw rows that the landed files of this feed give.
SELECT
    cells[1] AS rental_id, cells[2] AS user_id, cells[3] AS bike_id, cells[4] AS start_station_id,
    cells[5] AS end_station_id, cells[6] AS start_time, cells[7] AS end_time, cells[8] AS duration_sec,
    cells[9] AS distance_km, cells[10] AS price, cells[11] AS plan_type, cells[12] AS channel,
    cells[13] AS device_info, cells[14] AS start_gps, cells[15] AS end_gps, cells[16] AS is_flagged,
    TIMESTAMP '2025-03-01' AS _loaded_at, _source_file, _row_number
FROM data_lines
WHERE feed = 'rentals' AND cells IS NOT NULL AND overflow IS NULL
