SELECT rental_id, duration_sec, reported_km, flag_unrealistic_speed
FROM scored_rentals
WHERE run = 'final'
