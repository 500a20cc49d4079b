-- Starting from each key's first valid load, repeatedly take the next load that differs from the last one taken.
WITH RECURSIVE updates AS (
    SELECT * FROM typed_users WHERE user_id <> '' AND age_in_load = 1 AND is_valid_record
),
taken AS (
    (SELECT DISTINCT ON (user_id) * FROM updates ORDER BY user_id, _loaded_at)
    UNION ALL (
        SELECT DISTINCT ON (b.user_id) b.*
        FROM taken AS a
        JOIN updates AS b ON b.user_id = a.user_id AND b._loaded_at > a._loaded_at
        WHERE list_bool_or([
            json_extract_string(to_json(a), field) <> json_extract_string(to_json(b), field)
            FOR field IN ['email', 'phone', 'kyc_status', 'region', 'address']
        ])
        ORDER BY b.user_id, b._loaded_at
    )
)
SELECT
    row_number() OVER (ORDER BY user_id, _loaded_at) AS sk_user,
    user_id, customer_name, dob, gender, email, phone, address, city, state, region, kyc_status,
    registration_date, is_student, corporate_id,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY user_id ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current,
    _source_file
FROM taken
