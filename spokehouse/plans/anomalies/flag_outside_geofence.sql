SELECT rental_id, start_gps, flag_outside_geofence
FROM scored_rentals
WHERE run = 'final'
