SELECT rental_id, reported_km, gps_km, flag_gps_mismatch
FROM scored_rentals
WHERE run = 'final'
