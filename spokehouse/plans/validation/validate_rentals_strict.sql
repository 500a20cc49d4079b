SELECT
    rental_id, is_valid_times, is_valid_distance, is_valid_price,
    is_valid_times AND is_valid_distance AND is_valid_price AS is_valid_record,
    (is_valid_times AND is_valid_distance AND is_valid_price) IS TRUE AS admitted_strict,
    is_valid_times IS NOT FALSE AS admitted_default
FROM validate_rentals
