-- The valid rentals with their derived attributes, scores and start zone.
SELECT *, (SELECT city_zone FROM current_stations WHERE station_id = start_station_id) AS start_zone
FROM scored_rentals
JOIN trip_attributes USING (rental_id, age)
WHERE run = 'final' AND is_valid_record
