-- Every delivered text that spells a date, with that date if it exists.
SELECT DISTINCT text, try_strptime(trim(text, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE AS day
FROM (
    SELECT install_date AS text FROM raw_stations
    UNION ALL SELECT unnest([purchase_date, last_service_date]) FROM raw_bikes
    UNION ALL SELECT unnest([dob, registration_date]) FROM raw_users
)
WHERE regexp_full_match(text, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}) *')
    AND NOT contains(text, '0000')
