SELECT login, rental_id, start_station_id, start_city_zone, start_time, price
FROM user_role_mapping
JOIN zoned_trips ON role_type IN ('MANAGER', 'ANALYST') OR (role_type = 'OPS' AND start_city_zone = mapped_zone)
