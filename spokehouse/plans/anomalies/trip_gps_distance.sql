SELECT rental_id, start_gps, end_gps, gps_km
FROM scored_rentals
WHERE run = 'final'
