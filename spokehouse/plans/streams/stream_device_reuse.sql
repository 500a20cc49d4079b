SELECT rental_id, user_id, device_info, start_time, flag_device_reuse, anomaly_score, is_high_risk
FROM validate_rentals
