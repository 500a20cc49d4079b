-- The current stations after one run over all raw rows.
SELECT * FROM validate_stations WHERE is_valid_record
