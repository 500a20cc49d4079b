SELECT * FROM landed_rentals
