-- The current bikes after one run over all raw rows.
SELECT * FROM validate_bikes WHERE is_valid_record
