-- After a single run, a version's surrogate key is the rank of its natural key.
WITH ranks AS (
    SELECT 'rider' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) AS sk FROM current_users
    UNION ALL SELECT 'bike', bike_id, row_number() OVER (ORDER BY bike_id) FROM current_bikes
    UNION ALL SELECT 'station', station_id, row_number() OVER (ORDER BY station_id) FROM current_stations
)
SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, plan_type, channel, device_info, start_gps, end_gps, is_flagged,
    (SELECT sk FROM ranks WHERE kind = 'rider' AND id = user_id) AS sk_user,
    (SELECT sk FROM ranks WHERE kind = 'bike' AND id = bike_id) AS sk_bike_start,
    (SELECT sk FROM ranks WHERE kind = 'station' AND id = start_station_id) AS sk_start_station,
    (SELECT sk FROM ranks WHERE kind = 'station' AND id = end_station_id) AS sk_end_station,
    duration_min, speed_kmh, day_of_week, hour_of_day, week_of_year, revenue_bucket,
    COLUMNS('^flag_'), anomaly_score, is_high_risk, _source_file
FROM facts
