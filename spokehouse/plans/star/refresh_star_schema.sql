WITH valid AS (
    SELECT * EXCLUDE (anomaly_score, is_high_risk)
    FROM scored_rentals JOIN trip_attributes USING (rental_id, age)
    WHERE is_valid_record
),
writes AS (
    SELECT *, TIMESTAMP '2025-02-15' AS run_time FROM valid WHERE run = 'a day short'
    UNION ALL
    SELECT *, TIMESTAMP '2025-03-01' FROM valid WHERE run = 'final' AND _loaded_at >= TIMESTAMP '2025-02-14'
    UNION ALL
    SELECT was.* REPLACE (now.flag_device_reuse AS flag_device_reuse), TIMESTAMP '2025-03-01'
    FROM valid AS was JOIN valid AS now USING (rental_id, age)
    WHERE was.run = 'a day short' AND now.run = 'final' AND was.flag_device_reuse <> now.flag_device_reuse
),
in_force AS (
    SELECT table_name, id, run_time AS moment, max(valid_from) AS valid_from
    FROM refreshed_versions JOIN (SELECT DISTINCT run_time FROM writes) ON valid_from <= run_time
    GROUP BY ALL
)
SELECT DISTINCT ON (rental_id)
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    duration_min, speed_kmh, revenue_bucket, COLUMNS('^flag_'),
    list_sum([*COLUMNS('^flag_')]::INT[])::INT AS anomaly_score,
    anomaly_score > 1 AS is_high_risk,
    rider.valid_from AS user_valid_from, bike.valid_from AS bike_valid_from, station.valid_from AS station_valid_from,
    _source_file,
    min(run_time) OVER (PARTITION BY rental_id) AS _created_at,
    run_time AS _updated_at
FROM writes
LEFT JOIN in_force AS rider ON rider.table_name = 'dim_users' AND rider.id = user_id AND rider.moment = run_time
LEFT JOIN in_force AS bike ON bike.table_name = 'dim_bikes' AND bike.id = bike_id AND bike.moment = run_time
LEFT JOIN in_force AS station
    ON station.table_name = 'dim_stations' AND station.id = start_station_id AND station.moment = run_time
ORDER BY rental_id, run_time DESC
