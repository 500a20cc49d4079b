UNPIVOT (
    SELECT
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM current_users)) AS orphan_rentals_no_user,
        count(bike_id) FILTER (bike_id NOT IN (SELECT bike_id FROM current_bikes)) AS orphan_rentals_no_bike,
        count(start_station_id) FILTER (start_station_id NOT IN (SELECT station_id FROM current_stations))
            AS orphan_rentals_no_start_station
    FROM trips
) ON COLUMNS(*) INTO NAME check_name VALUE violations
