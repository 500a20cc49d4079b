SELECT
    rental_id, fact.user_id, fact.bike_id, start_station_id, start_time, price, revenue_bucket,
    region, rider.valid_from AS user_valid_from,
    bike.status AS bike_status, bike.valid_from AS bike_valid_from,
    city_zone AS start_city_zone, station.valid_from AS station_valid_from
FROM stream_facts AS fact
LEFT JOIN (FROM dim_users WHERE is_current) AS rider USING (user_id)
LEFT JOIN (FROM dim_bikes WHERE is_current) AS bike USING (bike_id)
LEFT JOIN (FROM dim_stations WHERE is_current) AS station ON station_id = start_station_id
