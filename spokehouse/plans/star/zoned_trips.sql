-- Trips with the current zones of their two stations.
SELECT
    *,
    (SELECT city_zone FROM current_stations WHERE station_id = start_station_id) AS start_city_zone,
    (SELECT city_zone FROM current_stations WHERE station_id = end_station_id) AS end_city_zone
FROM trips
