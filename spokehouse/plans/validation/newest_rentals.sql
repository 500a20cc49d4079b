-- Each rental's record, valid or not.
SELECT * FROM typed_rentals WHERE rental_id <> '' AND age = 1
