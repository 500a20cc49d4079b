SELECT
    bike_id,
    battery_level,
    (TRY_CAST(
        regexp_extract(battery_level, '^[\s\v\pZ\x{85}\x{FEFF}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE
    ) BETWEEN 0 AND 100) IS TRUE AS battery_ok,
    _loaded_at, _source_file, _row_number
FROM raw_bikes
