SELECT
    rental_id, start_time,
    rider.valid_from AS user_valid_from, region, kyc_status,
    bike.valid_from AS bike_valid_from, bike.status AS bike_status, battery_level,
    station.valid_from AS station_valid_from, city_zone AS start_city_zone, capacity
FROM (
    SELECT
        *,
        (SELECT greatest(min(valid_from), start_time) FROM dim_users WHERE user_id = trip.user_id) AS rider_at,
        (SELECT greatest(min(valid_from), start_time) FROM dim_bikes WHERE bike_id = trip.bike_id) AS bike_at,
        (SELECT greatest(min(valid_from), start_time) FROM dim_stations WHERE station_id = start_station_id)
            AS station_at
    FROM trips AS trip
) AS trip
ASOF LEFT JOIN dim_users AS rider
    ON rider.user_id = if(start_time IS NULL, NULL, trip.user_id) AND rider_at >= rider.valid_from
ASOF LEFT JOIN dim_bikes AS bike
    ON bike.bike_id = if(start_time IS NULL, NULL, trip.bike_id) AND bike_at >= bike.valid_from
ASOF LEFT JOIN dim_stations AS station
    ON station_id = if(start_time IS NULL, NULL, start_station_id) AND station_at >= station.valid_from
