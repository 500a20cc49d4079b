SELECT user_id, phone, (len(digits) = 10 OR (len(digits) = 11 AND digits[1] = '1')) IS TRUE AS phone_ok, COLUMNS('^_')
FROM (SELECT *, regexp_extract_all(phone, '[0-9]') AS digits FROM raw_users)
