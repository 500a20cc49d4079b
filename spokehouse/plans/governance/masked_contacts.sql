-- Every pair of cleaned contact values, with what each role sees of it.
SELECT DISTINCT
    email AS true_email,
    phone AS true_phone,
    unnest(['MANAGER', 'ANALYST', 'OPS']) AS role_type,
    unnest([email, email[1] || '****' || regexp_extract(email, '@[^@]*'), '****']) AS seen_email,
    unnest([phone, '****' || regexp_replace(phone, '[^0-9]', '', 'g')[-4:], '****']) AS seen_phone
FROM typed_users
