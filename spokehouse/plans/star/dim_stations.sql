-- Starting from each key's first valid load, repeatedly take the next load that differs from the last one taken.
WITH RECURSIVE updates AS (
    SELECT * FROM typed_stations WHERE station_id <> '' AND age_in_load = 1 AND is_valid_record
),
taken AS (
    (SELECT DISTINCT ON (station_id) * FROM updates ORDER BY station_id, _loaded_at)
    UNION ALL (
        SELECT DISTINCT ON (b.station_id) b.*
        FROM taken AS a
        JOIN updates AS b ON b.station_id = a.station_id AND b._loaded_at > a._loaded_at
        WHERE list_bool_or([
            json_extract_string(to_json(a), field) <> json_extract_string(to_json(b), field)
            FOR field IN ['station_name', 'capacity', 'status', 'city_zone', 'latitude', 'longitude']
        ])
        ORDER BY b.station_id, b._loaded_at
    )
)
SELECT
    row_number() OVER (ORDER BY station_id, _loaded_at) AS sk_station,
    station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone, install_date, status,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY station_id ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current,
    _source_file
FROM taken
