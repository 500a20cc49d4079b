-- Every delivered text that spells a number.
SELECT DISTINCT text, trim(text, ' ') AS numeral
FROM (
    SELECT unnest([latitude, longitude, capacity]) AS text FROM raw_stations
    UNION ALL SELECT unnest([odometer_km, battery_level]) FROM raw_bikes
    UNION ALL SELECT unnest([duration_sec, distance_km, price]) FROM raw_rentals
    UNION ALL SELECT unnest(string_split(concat_ws(',', trim(start_gps, ' '), trim(end_gps, ' ')), ','))
    FROM raw_rentals
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
