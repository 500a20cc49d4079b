SELECT origin.role_type, rental_id, origin.seen AS start_gps, destination.seen AS end_gps
FROM trips
JOIN masked_positions AS origin ON origin.position IS NOT DISTINCT FROM start_gps
JOIN masked_positions AS destination
    ON destination.position IS NOT DISTINCT FROM end_gps AND destination.role_type = origin.role_type
