WITH states AS (
    SELECT state, rental_id, struct_pack(
        user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
        distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged
    ) AS image
    FROM (SELECT 'was' AS state, * FROM early_rentals UNION ALL SELECT 'is', * FROM newest_rentals)
    WHERE is_valid_record
),
paired AS (
    SELECT rental_id, any_value(image) FILTER (state = 'was') AS was, any_value(image) FILTER (state = 'is') AS now
    FROM states
    GROUP BY rental_id
)
SELECT
    CASE WHEN was IS NULL THEN 'INSERT' WHEN now IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
    rental_id,
    unnest(coalesce(now, was)),
    if(
        was IS NULL OR now IS NULL,
        NULL,
        array_to_string([f FOR f IN json_keys(to_json(now)) IF (to_json(was) -> f) <> (to_json(now) -> f)], ',')
    ) AS changed_columns
FROM paired
WHERE was IS DISTINCT FROM now
