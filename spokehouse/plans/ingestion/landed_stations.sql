-- The raw rows that the landed files of this feed give.
SELECT
    cells[1] AS station_id, cells[2] AS station_name, cells[3] AS latitude, cells[4] AS longitude,
    cells[5] AS capacity, cells[6] AS neighborhood, cells[7] AS city_zone, cells[8] AS install_date,
    cells[9] AS status,
    TIMESTAMP '2025-03-01' AS _loaded_at, _source_file, _row_number
FROM data_lines
WHERE feed = 'stations' AND cells IS NOT NULL AND overflow IS NULL
