-- The valid rentals that make a rider active on 2025-03-01.
SELECT * FROM zoned_trips WHERE start_time >= TIMESTAMP '2025-01-30'
