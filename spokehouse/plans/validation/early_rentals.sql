-- Each rental's record as the loads before 2025-02-15 had it.
SELECT DISTINCT ON (rental_id) *
FROM typed_rentals
WHERE rental_id <> '' AND _loaded_at < TIMESTAMP '2025-02-15'
ORDER BY rental_id, age
