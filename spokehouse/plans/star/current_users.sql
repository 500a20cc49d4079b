-- The current riders after one run over all raw rows.
SELECT * FROM validate_users WHERE is_valid_record
