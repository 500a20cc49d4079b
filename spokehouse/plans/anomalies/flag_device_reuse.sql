SELECT rental_id, user_id, device_info, start_time, flag_device_reuse
FROM scored_rentals
WHERE run = 'final'
