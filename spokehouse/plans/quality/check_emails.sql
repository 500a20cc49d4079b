SELECT
    user_id,
    email,
    regexp_full_match(
        email, '[\s\v\pZ\x{85}\x{FEFF}]*[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}[\s\v\pZ\x{85}\x{FEFF}]*'
    ) IS TRUE AS email_ok,
    _loaded_at, _source_file, _row_number
FROM raw_users
