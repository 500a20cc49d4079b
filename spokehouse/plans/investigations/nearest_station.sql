-- A hundredth of a degree of latitude is over a kilometre everywhere, so the join loses no candidate.
SELECT
    rental_id,
    start_station_id,
    first(station_id ORDER BY metres, station_id) FILTER (metres <= 500) AS nearest_station_id,
    (min(metres) FILTER (metres <= 500))::INT AS distance_m,
    count(*) FILTER (metres <= 500) AS stations_in_reach,
    (nearest_station_id = start_station_id) IS TRUE AS matches_reported
FROM (
    SELECT
        rental_id, start_station_id, station_id,
        sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2 AS haversine,
        floor(2 * 6371000 * asin(sqrt(if(haversine > 1, 1, haversine))) + 0.5) AS metres
    FROM trips
    JOIN measured_points ON text = start_gps
    LEFT JOIN current_stations ON latitude BETWEEN lat - 0.01 AND lat + 0.01
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
GROUP BY rental_id, start_station_id
