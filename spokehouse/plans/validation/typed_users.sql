-- Every different raw rider row, typed, checked and ranked.
SELECT
    typed.*,
    if(email NOT LIKE '%@%.%' OR contains(email, chr(10)), 'INVALID_EMAIL', NULL) AS validation_errors,
    validation_errors IS NULL AS is_valid_record,
    age,
    age_in_load
FROM (
    SELECT trim(COLUMNS('^(user_id|phone|address|region)$'), ' '),
        array_to_string(
            [upper(word[1]) || lower(word[2:])
                FOR word IN string_split(trim(COLUMNS('^(customer_name|gender|city|state)$'), ' '), ' ')],
            ' '
        ),
        lower(trim(email, ' ')) AS email,
        upper(trim(kyc_status, ' ')) AS kyc_status,
        (SELECT day FROM delivered_dates WHERE text = dob) AS dob,
        (SELECT day FROM delivered_dates WHERE text = registration_date) AS registration_date,
        regexp_full_match(is_student, '(?i) *(y|yes|true|1) *') AS is_student,
        nullif(trim(corporate_id, ' '), '') AS corporate_id,
        COLUMNS('^_')
    FROM (SELECT DISTINCT * FROM raw_users)
) AS typed
JOIN raw_row_ranks USING (_loaded_at, _source_file, _row_number)
WHERE table_name = 'raw_users'
