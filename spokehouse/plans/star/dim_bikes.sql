-- Starting from each key's first valid load, repeatedly take the next load that differs from the last one taken.
WITH RECURSIVE updates AS (
    SELECT * FROM typed_bikes WHERE bike_id <> '' AND age_in_load = 1 AND is_valid_record
),
taken AS (
    (SELECT DISTINCT ON (bike_id) * FROM updates ORDER BY bike_id, _loaded_at)
    UNION ALL (
        SELECT DISTINCT ON (b.bike_id) b.*
        FROM taken AS a
        JOIN updates AS b ON b.bike_id = a.bike_id AND b._loaded_at > a._loaded_at
        WHERE list_bool_or([
            json_extract_string(to_json(a), field) <> json_extract_string(to_json(b), field)
            FOR field IN ['battery_level', 'odometer_km', 'last_service_date', 'firmware_version', 'status']
        ])
        ORDER BY b.bike_id, b._loaded_at
    )
)
SELECT
    row_number() OVER (ORDER BY bike_id, _loaded_at) AS sk_bike,
    bike_id, bike_type, status, purchase_date, last_service_date, odometer_km, battery_level, firmware_version,
    is_ebike,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY bike_id ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current,
    _source_file
FROM taken
