SELECT
    rental_id, user_id, bike_id, start_station_id, end_station_id,
    rider.* EXCLUDE (id), bike.* EXCLUDE (id), origin.* EXCLUDE (id), destination.* EXCLUDE (id),
    start_time, end_time, duration_sec, duration_min, distance_km, speed_kmh, price, revenue_bucket,
    plan_type, channel, device_info, start_gps, end_gps, day_of_week, hour_of_day, week_of_year,
    COLUMNS('^flag_'), anomaly_score, is_high_risk, is_flagged
FROM facts
LEFT JOIN (
    SELECT user_id AS id, customer_name, email, phone, region, city AS user_city, kyc_status, is_student, corporate_id
    FROM current_users
) AS rider ON rider.id = user_id
LEFT JOIN (
    SELECT bike_id AS id, bike_type, battery_level, is_ebike, odometer_km, firmware_version FROM current_bikes
) AS bike ON bike.id = bike_id
LEFT JOIN (SELECT station_id, station_name, city_zone, neighborhood, latitude, longitude FROM current_stations)
    AS origin (id, start_station_name, start_city_zone, start_neighborhood, start_lat, start_lon)
    ON origin.id = start_station_id
LEFT JOIN (SELECT station_id, station_name, city_zone FROM current_stations)
    AS destination (id, end_station_name, end_city_zone)
    ON destination.id = end_station_id
