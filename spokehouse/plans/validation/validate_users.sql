SELECT
    user_id, customer_name, dob, gender, email, phone, address, city, state, region, kyc_status,
    registration_date, is_student, corporate_id,
    email IS NOT NULL AND is_valid_record AS is_valid_email,
    (phone <> '') IS TRUE AS is_valid_phone,
    (dob <= DATE '2025-03-01') IS TRUE AS is_valid_dob,
    is_valid_record, validation_errors, _loaded_at, _source_file, _row_number
FROM typed_users
WHERE user_id <> '' AND age = 1
