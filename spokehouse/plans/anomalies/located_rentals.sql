-- Typed rental rows with their exact start position and the distance between their two positions.
SELECT
    rental.*,
    (SELECT TRY_CAST(numeral AS DECIMAL(10, 6)) FROM delivered_numbers WHERE text = split_part(start_gps, ',', 1))
        AS pickup_lat,
    (SELECT TRY_CAST(numeral AS DECIMAL(10, 6)) FROM delivered_numbers WHERE text = split_part(start_gps, ',', 2))
        AS pickup_lon,
    sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2 AS haversine,
    if(
        haversine IS NULL, NULL, floor(2 * 6371000 * asin(sqrt(least(greatest(haversine, 0), 1))) + 0.5)::BIGINT * 0.001
    )::DECIMAL(10, 3) AS gps_km
FROM typed_rentals AS rental
LEFT JOIN measured_points AS a ON a.text = start_gps
LEFT JOIN measured_points AS b ON b.text = end_gps
WHERE rental_id <> ''
