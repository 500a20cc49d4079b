SELECT rental_id, duration_sec, flag_ultra_short_trip
FROM scored_rentals
WHERE run = 'final'
