SELECT
    table_name, natural_key, status, is_valid_record, validation_errors,
    first(checked._loaded_at) OVER arrival AS _loaded_at,
    _source_file,
    first(checked._row_number) OVER arrival AS _row_number,
    checked._loaded_at AS _validated_at
FROM checked_rows AS checked
WHERE table_name <> 'raw_rentals' AND natural_key <> '' AND age_in_load = 1
WINDOW arrival AS (PARTITION BY table_name, natural_key ORDER BY checked._loaded_at)
QUALIFY age = 1
