SELECT rental_id, rental.bike_id, bike_type, battery_level, flag_zero_battery_ebike
FROM validate_rentals AS rental
LEFT JOIN validate_bikes AS bike ON bike.bike_id = rental.bike_id
