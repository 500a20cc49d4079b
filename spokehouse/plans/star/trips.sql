-- The valid rentals with their derived attributes, unscored.
SELECT * FROM newest_rentals JOIN trip_attributes USING (rental_id, age) WHERE is_valid_record
